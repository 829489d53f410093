-- uses: path_costs
SELECT node, seed AS hub_node, cost FROM path_costs
WHERE seed IN (SELECT node FROM facilities WHERE stage = 'hub')
QUALIFY row_number() OVER (PARTITION BY node ORDER BY cost, seed) = 1
