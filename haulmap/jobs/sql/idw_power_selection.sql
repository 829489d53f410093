-- uses: samples
WITH used AS (
    SELECT t.farm_id, t.z AS actual, s.z, (s.x - t.x) * (s.x - t.x) + (s.y - t.y) * (s.y - t.y) AS d2
    FROM samples t, samples s
    WHERE t.member = 1 AND s.farm_id <> t.farm_id AND d2 <= 1e6
    QUALIFY row_number() OVER (PARTITION BY t.farm_id ORDER BY d2, s.farm_id, s.member) <= 12
), errors AS (
    SELECT power, coalesce(avg(z) FILTER (d2 < 1e-13), sum(z * weight) / sum(weight)) - actual AS error
    FROM (SELECT *, greatest(d2, 1e-13) ^ (-power / 2) AS weight FROM used, range(1, 5) AS powers(power))
    GROUP BY power, farm_id, actual
)
SELECT *, row_number() OVER (ORDER BY rmse, power) = 1 AS is_best
FROM (
    SELECT power::INT AS power, count(*) AS n_targets, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
    FROM errors GROUP BY ALL
)
