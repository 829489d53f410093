SELECT scenario, edge_id, source_node, target_node, haul_cost AS cost
FROM road_edges, range(2) AS scenarios(scenario)
