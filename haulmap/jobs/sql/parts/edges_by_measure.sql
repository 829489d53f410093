SELECT scenario, edge_id, source_node, target_node, [haul_cost, travel_min, length_m][scenario + 1] AS cost
FROM road_edges, range(3) AS scenarios(scenario)
