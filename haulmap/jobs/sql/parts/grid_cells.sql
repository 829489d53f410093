-- uses: extent
SELECT i::INT AS i, j::INT AS j,
       xmin + (i + 0.5) * (xmax - xmin) / 256 AS x, ymin + (j + 0.5) * (ymax - ymin) / 256 AS y
FROM extent, range(256) AS across(i), range(256) AS up(j)
