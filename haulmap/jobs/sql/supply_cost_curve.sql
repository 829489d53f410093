-- uses: routed_farms
SELECT farm_id, total_cost, row_number() OVER by_cost AS place, (sum(kg) OVER by_cost)::BIGINT AS running_kg,
       running_kg / nullif(sum(kg) OVER (), 0) AS running_share
FROM routed_farms
WINDOW by_cost AS (ORDER BY total_cost, farm_id)
