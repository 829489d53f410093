SELECT edge_id, source_node, target_node, if(isfinite(cost) AND cost >= 0, cost, NULL) AS haul_cost,
       update_id, changed_at
FROM (
    SELECT edge_id, source_node, target_node, update_id, changed_at,
           if(update_id IS NULL, e.haul_cost, u.haul_cost) AS cost
    FROM road_edges e LEFT JOIN (FROM edge_cost_updates WHERE changed_at IS NOT NULL) u USING (edge_id)
    QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY changed_at DESC, update_id DESC) = 1
)
