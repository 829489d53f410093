WITH spaced AS (
    SELECT *, upper(trim(regexp_replace(wkt, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')) AS text,
           '[+-]?(?:\d+\.?\d*|\.\d+)(?:E[+-]?\d+)?' AS number
    FROM layer_features
), decoded AS (
    SELECT *, regexp_replace(regexp_replace(text, ' ?([(),]) ?', '\1', 'g'), number, '0', 'g') AS shape,
           list_transform(regexp_extract_all(text, number), lambda n: try_cast(n AS DOUBLE)) AS numbers
    FROM spaced
), judged AS (
    SELECT feature_id, stage,
           CASE WHEN stage IS NULL OR stage NOT IN ('farm', 'hub', 'mill', 'roaster', 'exporter') THEN 'bad_stage'
                WHEN srid <> 32615 THEN 'bad_srid'
                WHEN shape IN ('POINT EMPTY', 'MULTIPOINT EMPTY') THEN 'empty'
                WHEN regexp_full_match(shape, 'POINT\(0 0\)|MULTIPOINT\((0 0|\(0 0\))(,(0 0|\(0 0\)))*\)')
                     AND len(list_filter(numbers, lambda n: isfinite(n))) = len(numbers) THEN 'ok'
                ELSE 'bad_geometry' END AS status,
           if(status = 'ok', numbers, NULL) AS xy
    FROM decoded
)
SELECT feature_id, stage, status, (len(xy) // 2)::INT AS n_points, xy[1] AS x, xy[2] AS y,
       list_avg(xy[1:-1:2]) AS mean_x, list_avg(xy[2:-1:2]) AS mean_y, if(status = 'ok', 32615, NULL) AS srid
FROM judged
