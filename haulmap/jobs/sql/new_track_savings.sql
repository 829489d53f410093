-- uses: edges_with_tracks AS priced_edges, routes
SELECT farm_node, a.total_cost AS old_total, b.total_cost AS new_total, b.hub_node AS new_hub_node,
       a.total_cost - b.total_cost AS saving
FROM (FROM routes WHERE scenario = 0) a FULL JOIN (FROM routes WHERE scenario = 1) b USING (farm_node)
