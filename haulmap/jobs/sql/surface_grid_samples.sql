-- uses: grid_cells, samples, extent
SELECT i, j, x, y, count(z) AS n_samples, avg(z) AS mean_cost
FROM grid_cells
LEFT JOIN (
    SELECT least(floor((x - xmin) / (xmax - xmin) * 256), 255)::INT AS i,
           least(floor((y - ymin) / (ymax - ymin) * 256), 255)::INT AS j, z
    FROM samples, extent
) USING (i, j)
GROUP BY ALL
