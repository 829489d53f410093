WITH states AS (
    SELECT edge_id, NULL AS valid_from, haul_cost AS cost FROM road_edges
    UNION ALL
    SELECT edge_id, changed_at, haul_cost FROM edge_cost_updates SEMI JOIN road_edges USING (edge_id)
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edge_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT edge_id, valid_from, if(isfinite(cost) AND cost >= 0, cost, NULL) AS haul_cost FROM states
    QUALIFY valid_from IS NULL
         OR haul_cost IS DISTINCT FROM lag(haul_cost) OVER (PARTITION BY edge_id ORDER BY valid_from NULLS FIRST)
)
SELECT edge_id, row_number() OVER in_time::INT AS version, haul_cost, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY edge_id ORDER BY valid_from NULLS FIRST)
