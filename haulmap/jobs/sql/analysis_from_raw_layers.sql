-- uses: imported_sites AS sites, routes
SELECT feature_id, farm_node, hub_node, exporter_node, total_cost
FROM sites JOIN routes ON stage = 'farm' AND node = farm_node
