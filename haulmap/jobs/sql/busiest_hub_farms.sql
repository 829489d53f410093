-- uses: routed_farms
SELECT farm_id, farm_node, hub_node, x, y, cost_farm_hub FROM routed_farms
WHERE hub_node = (SELECT hub_node FROM routed_farms GROUP BY hub_node ORDER BY count(*) DESC, hub_node LIMIT 1)
