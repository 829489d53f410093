SELECT 0 AS scenario, edge_id, source_node, target_node, length_m AS cost FROM road_edges
