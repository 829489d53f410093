-- uses: path_costs
SELECT node AS origin, seed AS destination, cost,
       row_number() OVER (PARTITION BY node ORDER BY cost, seed)::INT AS place
FROM path_costs
WHERE node <> seed
  AND seed IN (SELECT node FROM facilities WHERE stage = 'exporter')
  AND node IN (SELECT node FROM farms UNION SELECT node FROM facilities)
