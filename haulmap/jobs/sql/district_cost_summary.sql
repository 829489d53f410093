-- uses: placed_farms, routes
SELECT coalesce(nullif(lower(trim(district, ' ')), ''), '(none)') AS district, count(*) AS n_farms,
       count(total_cost) AS n_routed, avg(total_cost) AS mean_cost, median(total_cost) AS median_cost,
       sum(total_cost * kg) / nullif(sum(kg) FILTER (total_cost IS NOT NULL), 0) AS weighted_cost
FROM placed_farms LEFT JOIN routes ON farm_node = node
GROUP BY 1
