SELECT 0 AS scenario, edge_id, source_node, target_node, haul_cost + 4 * travel_min AS cost FROM road_edges
