-- uses: edges_in_outages AS priced_edges, routes
SELECT ['ferry', 'rail'][outage] AS road_class, a.farm_node, n_farms, a.hub_node, a.total_cost,
       b.hub_node AS new_hub_node, b.total_cost AS new_total_cost
FROM (FROM routes WHERE scenario = 0) a
JOIN (SELECT node, count(*) AS n_farms FROM farms GROUP BY ALL) ON node = a.farm_node
CROSS JOIN range(1, 3) AS outages(outage)
LEFT JOIN routes b ON b.scenario = outage AND b.farm_node = a.farm_node
WHERE a.hub_node IS DISTINCT FROM b.hub_node OR a.total_cost IS DISTINCT FROM b.total_cost
