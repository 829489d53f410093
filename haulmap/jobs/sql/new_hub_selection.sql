-- uses: candidate_paths
WITH RECURSIVE picks(opened, n_farms, saving) AS (
    SELECT []::BIGINT[], 0::BIGINT, 0::DOUBLE
    UNION ALL
    (
        SELECT list_append(opened, candidate_node), sum(n_sites)::BIGINT, sum(n_sites * (standing - cost)) AS saved
        FROM (
            SELECT opened, p.*,
                   min(if(list_contains(opened, candidate_node), cost, present)) OVER (PARTITION BY origin) AS standing
            FROM picks, candidate_paths p WHERE len(opened) < 10
        )
        WHERE cost < standing
        GROUP BY opened, candidate_node ORDER BY saved DESC, candidate_node LIMIT 1
    )
)
SELECT len(opened)::INT AS pick, opened[-1] AS candidate_node, n_farms, saving,
       sum(saving) OVER (ORDER BY len(opened)) AS running_saving
FROM picks WHERE len(opened) > 0
