-- uses: located_vertices
SELECT submission_id, stage, site_id,
       (SELECT arg_min(vertex_id, ((v.x - trunc(s.x)) ^ 2 + (v.y - trunc(s.y)) ^ 2, vertex_id))
        FROM located_vertices v) AS node,
       x, y, 32615 AS srid
FROM site_submissions s
WHERE stage IN ('farm', 'hub', 'mill', 'roaster', 'exporter') AND isfinite(x) AND isfinite(y)
