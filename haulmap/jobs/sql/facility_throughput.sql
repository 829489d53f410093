-- uses: routed_farms, terminals
WITH arrivals AS (
    SELECT kg, unnest(['hub', 'mill', 'roaster', 'exporter']) AS stage,
           unnest([hub_node, mill_node, roaster_node, exporter_node]) AS node,
           unnest([farm_node, hub_node, mill_node, roaster_node]) AS supplier,
           unnest([cost_farm_hub, cost_hub_mill, cost_mill_roaster, cost_roaster_exporter]) AS cost
    FROM routed_farms
)
SELECT stage, node, count(supplier) AS n_farms, coalesce(sum(kg), 0)::BIGINT AS harvest_kg,
       count(DISTINCT supplier) AS n_suppliers, coalesce(sum(kg / 1000 * cost), 0) AS inbound_spend
FROM terminals LEFT JOIN arrivals USING (stage, node)
WHERE stage <> 'farm'
GROUP BY ALL
