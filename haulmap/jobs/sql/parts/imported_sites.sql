-- uses: import_point_layers, located_vertices
SELECT 0 AS scenario, stage, feature_id,
       (SELECT arg_min(vertex_id, ((v.x - f.x) * (v.x - f.x) + (v.y - f.y) * (v.y - f.y), vertex_id))
        FROM located_vertices v) AS node
FROM import_point_layers f
WHERE status = 'ok'
