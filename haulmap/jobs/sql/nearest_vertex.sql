-- uses: located_vertices
SELECT vertex_id, x, y, sqrt((x - 231234.5) ^ 2 + (y - 1252345.5) ^ 2) AS distance_m
FROM located_vertices ORDER BY distance_m, vertex_id LIMIT 1
