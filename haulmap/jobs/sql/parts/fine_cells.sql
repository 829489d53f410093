-- uses: samples
WITH around AS (
    SELECT scenario, farm_id, member, z, floor(x / 100)::BIGINT + di AS i, floor(y / 100)::BIGINT + dj AS j,
           x - (100 * i + 50) AS dx, y - (100 * j + 50) AS dy, dx * dx + dy * dy AS d2
    FROM samples, range(-11, 12) AS across(di), range(-11, 12) AS up(dj)
), used AS (
    SELECT * FROM around WHERE d2 <= 1e6
    QUALIFY row_number() OVER (PARTITION BY scenario, i, j ORDER BY d2, farm_id, member) <= 12
)
SELECT scenario, i, j, count(*)::INT AS n_used,
       coalesce(avg(z) FILTER (d2 < 1e-13), sum(z / greatest(d2, 1e-13)) / sum(1 / greatest(d2, 1e-13))) AS value
FROM used GROUP BY ALL
