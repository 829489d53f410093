SELECT scenario, edge_id, source_node, target_node,
       haul_cost * if(scenario = 1 AND road_class = 'dirt', 2, 1) AS cost
FROM road_edges, range(2) AS scenarios(scenario)
WHERE scenario = 0 OR road_class IS DISTINCT FROM 'ferry'
