-- uses: routed_farms, hub_status, cost_surface
SELECT output_name, count(*) AS n_rows, count(*) AS n_keys, sum(cost) AS cost_sum
FROM (
    SELECT unnest(['farm_cost_table', 'cost_points_export']) AS output_name, total_cost AS cost FROM routed_farms
    UNION ALL SELECT 'farm_hub_assignments', NULL FROM routed_farms
    UNION ALL SELECT 'catchment_polygons', NULL FROM hub_status WHERE status = 'ok'
    UNION ALL SELECT 'cost_surface', value FROM cost_surface
)
GROUP BY ALL
