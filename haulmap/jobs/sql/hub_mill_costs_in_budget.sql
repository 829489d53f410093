-- uses: choices
SELECT origin AS hub_node, destination AS mill_node, cost, count(*) OVER (PARTITION BY origin) AS n_mills
FROM choices WHERE from_stage = 'hub' AND to_stage = 'mill' AND cost <= 400
