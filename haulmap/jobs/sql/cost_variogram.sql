-- uses: routes, located_vertices
WITH nodes AS (
    SELECT * FROM routes JOIN located_vertices ON vertex_id = farm_node
), pairs AS (
    SELECT sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance, a.total_cost - b.total_cost AS difference
    FROM nodes a JOIN nodes b ON a.farm_node < b.farm_node
)
SELECT floor(distance / 200)::INT AS lag_bin, count(*) AS n_pairs, avg(distance) AS mean_distance_m,
       avg(difference * difference) / 2 AS semivariance
FROM pairs WHERE distance < 2000 GROUP BY ALL
