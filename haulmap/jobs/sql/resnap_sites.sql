-- uses: located_vertices
WITH placed AS (
    SELECT 'farms' AS table_name, farm_id AS site_id, node, geom[1].x AS x, geom[1].y AS y FROM farms
    UNION ALL
    SELECT 'facilities', facility_id, node, geom[1].x, geom[1].y FROM facilities
), pairs AS (
    SELECT s.*, vertex_id, (v.x - s.x) * (v.x - s.x) + (v.y - s.y) * (v.y - s.y) AS d2
    FROM placed s, located_vertices v
    WHERE isfinite(s.x) AND isfinite(s.y)
)
SELECT table_name, site_id, node AS old_node, arg_min(vertex_id, (d2, vertex_id)) AS new_node,
       sqrt(min(d2)) AS distance_m
FROM pairs GROUP BY ALL HAVING old_node IS DISTINCT FROM new_node
