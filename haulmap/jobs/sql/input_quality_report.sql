WITH checked AS (
    SELECT 'road_vertices' AS table_name, unnest(['no_position', 'shared_position']) AS check_name,
           unnest([NOT coalesce(isfinite(x) AND isfinite(y), false), isfinite(x) AND isfinite(y) AND n > 1]) AS bad
    FROM (SELECT *, count(*) OVER (PARTITION BY x, y) AS n FROM road_vertices)
    UNION ALL
    SELECT 'road_edges', unnest(['null_end', 'unknown_end', 'self_loop', 'closed', 'no_cost']),
           unnest([source_node IS NULL OR target_node IS NULL,
                   source_node NOT IN (SELECT vertex_id FROM road_vertices)
                       OR target_node NOT IN (SELECT vertex_id FROM road_vertices),
                   source_node = target_node,
                   isfinite(haul_cost) AND haul_cost < 0,
                   NOT coalesce(isfinite(haul_cost), false)])
    FROM road_edges
    UNION ALL
    SELECT table_name, unnest(['null_node', 'unknown_node', 'no_position']),
           unnest([node IS NULL,
                   node NOT IN (SELECT vertex_id FROM road_vertices),
                   NOT coalesce(isfinite(geom[1].x) AND isfinite(geom[1].y), false)])
    FROM (SELECT 'farms' AS table_name, node, geom FROM farms UNION ALL SELECT 'facilities', node, geom FROM facilities)
)
SELECT table_name, check_name, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad FROM checked GROUP BY ALL
