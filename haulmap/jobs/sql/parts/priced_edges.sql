SELECT 0 AS scenario, edge_id, source_node, target_node, haul_cost AS cost FROM road_edges
