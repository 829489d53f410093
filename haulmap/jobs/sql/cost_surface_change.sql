-- uses: updated_edges AS priced_edges, fine_cells
SELECT *, new_value / nullif(old_value, 0) AS ratio
FROM (
    SELECT i, j, max(value) FILTER (scenario = 0) AS old_value, max(value) FILTER (scenario = 1) AS new_value
    FROM fine_cells GROUP BY ALL
)
