-- uses: choices
SELECT origin AS farm_node, place::INT AS place, destination AS hub_node, cost,
       cost - min(cost) OVER (PARTITION BY origin) AS extra_cost
FROM choices WHERE from_stage = 'farm' AND to_stage = 'hub' AND place <= 3
