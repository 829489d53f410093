-- uses: fine_cells, placed_farms
WITH RECURSIVE dear AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY j, i) AS cell FROM fine_cells
    WHERE value > 1.1 * (SELECT avg(value) FROM fine_cells)
), adjoining AS MATERIALIZED (
    SELECT p.cell AS a, q.cell AS b
    FROM dear p, (VALUES (0, 1), (1, 0), (0, -1), (-1, 0)) AS steps(di, dj), dear q
    WHERE q.i = p.i + di AND q.j = p.j + dj
), zones(cell, zone) USING KEY (cell) AS (
    SELECT cell, cell FROM dear
    UNION ALL
    SELECT b, min(z.zone)
    FROM zones z JOIN adjoining ON a = z.cell JOIN recurring.zones known ON known.cell = b
    WHERE z.zone < known.zone GROUP BY b
), homes AS (
    SELECT floor(x / 100)::BIGINT AS i, floor(y / 100)::BIGINT AS j, count(*) AS n FROM placed_farms GROUP BY ALL
)
SELECT arg_min(i, cell) AS i, arg_min(j, cell) AS j, count(*) AS n_cells, avg(value) AS mean_cost,
       max(value) AS max_cost, coalesce(sum(n), 0)::BIGINT AS n_farms
FROM dear JOIN zones USING (cell) LEFT JOIN homes USING (i, j)
GROUP BY zone
