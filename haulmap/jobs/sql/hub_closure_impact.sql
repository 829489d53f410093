-- uses: routed_farms, choices, legs
WITH fallbacks AS (
    SELECT a.origin AS farm_node, a.destination AS new_hub, a.cost + b.cost + c.cost + d.cost AS new_total
    FROM choices a
    JOIN legs b ON b.leg = 2 AND b.origin = a.destination
    JOIN legs c ON c.leg = 3 AND c.origin = b.destination
    JOIN legs d ON d.leg = 4 AND d.origin = c.destination
    WHERE from_stage = 'farm' AND to_stage = 'hub' AND place = 2
)
SELECT hub_node, count(*) AS n_farms, count(*) - count(new_hub) AS n_stranded,
       count(DISTINCT new_hub) AS n_receiving_hubs, coalesce(sum(new_total - total_cost), 0) AS cost_change
FROM routed_farms LEFT JOIN fallbacks USING (farm_node)
GROUP BY ALL
