-- uses: choices, routes
WITH tails AS (
    SELECT b.origin AS hub, min(b.cost + c.cost + d.cost) AS cost
    FROM choices b
    JOIN choices c ON c.origin = b.destination AND c.from_stage = 'mill' AND c.to_stage = 'roaster'
    JOIN choices d ON d.origin = c.destination AND d.from_stage = 'roaster' AND d.to_stage = 'exporter'
    WHERE b.from_stage = 'hub' AND b.to_stage = 'mill'
    GROUP BY ALL
), best AS (
    SELECT origin AS farm_node, hub AS best_hub_node, a.cost + tails.cost AS best_total
    FROM choices a JOIN tails ON hub = destination AND from_stage = 'farm' AND to_stage = 'hub'
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY best_total, hub) = 1
)
SELECT best.*, total_cost AS greedy_total, total_cost - best_total AS gap FROM best LEFT JOIN routes USING (farm_node)
