-- uses: located_vertices
SELECT submission_id, arg_min(vertex_id, (d2, vertex_id)) AS node, sqrt(min(d2)) AS distance_m
FROM (
    SELECT submission_id, vertex_id, (v.x - s.x) * (v.x - s.x) + (v.y - s.y) * (v.y - s.y) AS d2
    FROM site_submissions s, located_vertices v
    WHERE isfinite(s.x) AND isfinite(s.y)
)
GROUP BY ALL
