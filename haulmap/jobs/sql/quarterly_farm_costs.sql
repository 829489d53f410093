-- uses: quarterly_edges AS priced_edges, routes
SELECT (DATE '2024-01-01' + to_months(3 * scenario::INT))::DATE AS as_of, farm_node, hub_node, exporter_node, total_cost
FROM routes
