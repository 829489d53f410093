-- uses: edges_twice AS priced_edges, sites_after_registration AS sites, routes, terminals
SELECT later.farm_node, n_sites AS n_farms, later.hub_node, later.total_cost, earlier.total_cost AS old_total_cost
FROM routes later
JOIN terminals t ON t.scenario = 1 AND t.stage = 'farm' AND t.node = later.farm_node
LEFT JOIN routes earlier ON earlier.scenario = 0 AND earlier.farm_node = later.farm_node
WHERE later.scenario = 1
