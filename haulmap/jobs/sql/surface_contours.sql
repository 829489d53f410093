-- uses: fine_cells
WITH squares AS (
    SELECT i - di AS u, j - dj AS v, list({'x': 100 * di, 'y': 100 * dj, 'z': round(value, 6)} ORDER BY k) AS c
    FROM fine_cells, (VALUES (1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 0, 1)) AS corners(k, di, dj)
    GROUP BY ALL HAVING count(*) = 4
), sides AS (
    SELECT u, v, k, c[k] AS p, c[k % 4 + 1] AS q, c[1].z AS first, (c[1].z + c[2].z + c[3].z + c[4].z) / 4 AS mean,
           100 * unnest(generate_series(floor(least(p['z'], q['z']) / 100)::BIGINT,
                                        floor(greatest(p['z'], q['z']) / 100)::BIGINT)) AS level
    FROM squares, range(1, 5) AS ks(k)
), crossings AS (
    -- Crossings are listed so that each consecutive two lie around a corner that is cut off.
    SELECT level, list([p.x + (q.x - p.x) * (level - p.z) / (q.z - p.z),
                        p.y + (q.y - p.y) * (level - p.z) / (q.z - p.z)]
                       ORDER BY if((first >= level) = (mean >= level), k, k % 4)) AS ends
    FROM sides WHERE (p.z >= level) <> (q.z >= level)
    GROUP BY u, v, level
)
SELECT level, sum(len(ends) // 2)::BIGINT AS n_segments,
       sum(list_distance(ends[1], ends[2]) + coalesce(list_distance(ends[3], ends[4]), 0)) AS length_m
FROM crossings GROUP BY ALL
