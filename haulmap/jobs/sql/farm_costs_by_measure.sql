-- uses: edges_by_measure AS priced_edges, routed_farms
SELECT ['haul_cost', 'travel_min', 'length_m'][scenario + 1] AS measure, farm_id, hub_node, exporter_node, total_cost
FROM routed_farms
