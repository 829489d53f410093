-- uses: routed_farms
WITH hubs AS (
    SELECT scenario, hub_node, count(*) AS n_farms,
           count(DISTINCT (x, y)) FILTER (x IS NOT NULL) AS n_points,
           min({'x': x, 'y': y}) FILTER (x IS NOT NULL) AS p,
           max({'x': x, 'y': y}) FILTER (x IS NOT NULL) AS q
    FROM routed_farms GROUP BY ALL
)
SELECT scenario, hub_node, n_farms, n_points,
       CASE WHEN n_points < 3 THEN 'too_few_points'
            WHEN bool_and((q.x - p.x) * (y - p.y) = (q.y - p.y) * (x - p.x)) THEN 'collinear'
            ELSE 'ok' END AS status
FROM hubs JOIN routed_farms USING (scenario, hub_node)
GROUP BY scenario, hub_node, n_farms, n_points
