-- uses: path_costs
SELECT node, list(seed ORDER BY cost, seed)[1] AS exporter_node, list(cost ORDER BY cost)[1] AS cost,
       list(seed ORDER BY cost, seed)[2] AS second_node, list(cost ORDER BY cost)[2] AS second_cost
FROM path_costs
WHERE node <> seed
  AND seed IN (SELECT node FROM facilities WHERE stage = 'exporter')
  AND node IN (SELECT vertex_id FROM road_vertices)
GROUP BY node
