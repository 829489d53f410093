-- uses: grid_cells, samples
WITH used AS (
    SELECT i, j, z, s.x - c.x AS dx, s.y - c.y AS dy, dx * dx + dy * dy AS d2
    FROM grid_cells c
    JOIN (SELECT *, floor(x / 1200) + di AS u, floor(y / 1200) + dj AS v
          FROM samples, range(-1, 2) AS across(di), range(-1, 2) AS up(dj)) s
      ON u = floor(c.x / 1200) AND v = floor(c.y / 1200)
    WHERE (dx / 1200) ^ 2 + (dy / 600) ^ 2 <= 1
)
SELECT i, j, x, y, count(z) AS n_used,
       coalesce(avg(z) FILTER (d2 < 1e-13), sum(z / d2) / sum(1 / d2), 0) AS value
FROM grid_cells LEFT JOIN used USING (i, j)
GROUP BY ALL
