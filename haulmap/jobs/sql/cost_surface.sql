-- uses: grid_cells, samples
WITH pairs AS (
    SELECT c.*, z, (s.x - c.x) * (s.x - c.x) + (s.y - c.y) * (s.y - c.y) AS d2 FROM grid_cells c, samples s
)
SELECT i, j, x, y,
       coalesce(avg(z) FILTER (d2 < 1e-13), sum(z / greatest(d2, 1e-13)) / sum(1 / greatest(d2, 1e-13))) AS value
FROM pairs GROUP BY ALL
