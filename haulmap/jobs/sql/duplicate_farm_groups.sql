-- uses: placed_farms
WITH RECURSIVE close AS MATERIALIZED (
    SELECT p.farm_id AS a, q.farm_id AS b
    FROM placed_farms p JOIN placed_farms q ON q.x BETWEEN p.x - 6 AND p.x + 6
    WHERE (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= 25
), linked(a, b) AS (
    SELECT a, b FROM close UNION SELECT linked.a, close.b FROM linked JOIN close ON close.a = linked.b
)
SELECT a AS farm_id, min(b) AS group_id, count(*) AS n_farms, count(DISTINCT lower(trim(farm_name, ' '))) AS n_names
FROM linked JOIN farms ON farms.farm_id = b
GROUP BY a HAVING count(*) > 1
