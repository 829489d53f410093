-- uses: priced_edges
SELECT scenario, edge_id, unnest([source_node, target_node]) AS a, unnest([target_node, source_node]) AS b, cost
FROM priced_edges
WHERE source_node IS NOT NULL AND target_node IS NOT NULL AND isfinite(cost) AND cost >= 0
