SELECT scenario, edge_id, source_node, target_node, haul_cost AS cost
FROM road_edges, range(3) AS scenarios(scenario)
WHERE scenario = 0 OR road_class IS DISTINCT FROM ['ferry', 'rail'][scenario]
