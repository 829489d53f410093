-- uses: stream_merge_edge_costs
SELECT 0 AS scenario, edge_id, source_node, target_node, haul_cost AS cost FROM road_edges
UNION ALL
SELECT 1, edge_id, source_node, target_node, haul_cost FROM stream_merge_edge_costs
