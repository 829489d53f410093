-- uses: routed_farms
SELECT scenario, farm_id, member, point.x, point.y, total_cost AS z
FROM (SELECT *, unnest(geom) AS point, generate_subscripts(geom, 1) AS member FROM routed_farms)
WHERE isfinite(point.x) AND isfinite(point.y)
