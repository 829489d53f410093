-- uses: candidate_paths
SELECT node AS candidate_node, coalesce(sum(n_sites), 0)::BIGINT AS n_farms,
       coalesce(sum(n_sites * (present - cost)), 0) AS saving
FROM sites LEFT JOIN candidate_paths p ON p.candidate_node = node
WHERE stage = 'candidate'
GROUP BY ALL
