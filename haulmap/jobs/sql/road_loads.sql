-- uses: routed_farms, leg_paths
SELECT edge_id, count(*) AS n_passes, sum(kg)::BIGINT AS harvest_kg, sum(kg / 1000 * haul_cost) AS spend
FROM (
    SELECT kg, unnest([1, 2, 3, 4]) AS leg, unnest([farm_node, hub_node, mill_node, roaster_node]) AS origin
    FROM routed_farms
)
JOIN leg_paths USING (leg, origin)
JOIN road_edges USING (edge_id)
GROUP BY ALL
