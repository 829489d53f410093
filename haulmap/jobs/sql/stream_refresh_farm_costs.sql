-- uses: updated_edges AS priced_edges, routed_farms
SELECT farm_id, farm_node, hub_node, exporter_node, total_cost FROM routed_farms WHERE scenario = 1
