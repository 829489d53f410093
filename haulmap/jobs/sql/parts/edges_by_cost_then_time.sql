SELECT scenario, edge_id, source_node, target_node, if(scenario = 0, haul_cost, travel_min) AS cost
FROM road_edges, range(2) AS scenarios(scenario)
