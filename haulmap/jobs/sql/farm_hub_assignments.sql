-- uses: routed_farms
SELECT farm_id, farm_node, hub_node, x, y, 32615 AS srid FROM routed_farms
