-- uses: fine_cells
WITH cells AS (
    SELECT level::INT AS level, floor(i / 2 ^ level) AS u, floor(j / 2 ^ level) AS v, avg(value) AS value
    FROM fine_cells, range(5) AS levels(level)
    GROUP BY ALL
), tiles AS (
    SELECT level, floor(u / 256)::BIGINT AS tile_i, floor(v / 256)::BIGINT AS tile_j, 100 * 2 ^ level AS cell_m, value
    FROM cells
)
SELECT level, tile_i, tile_j, cell_m, tile_i * 256 * cell_m AS origin_x, tile_j * 256 * cell_m AS origin_y,
       count(*)::INT AS n_cells, min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM tiles GROUP BY ALL
