-- uses: routed_farms
SELECT hub_node, row_number() OVER (PARTITION BY hub_node ORDER BY total_cost DESC, farm_id)::INT AS place,
       farm_id, total_cost, avg(total_cost) OVER (PARTITION BY hub_node) AS hub_mean_cost
FROM routed_farms QUALIFY place <= 5
