-- uses: site_pairs
SELECT *, row_number() OVER (PARTITION BY scenario, from_stage, to_stage, origin ORDER BY cost, destination) AS place
FROM site_pairs
WHERE origin <> destination
