SELECT quarter AS scenario, e.edge_id, source_node, target_node,
       if(u.update_id IS NULL, e.haul_cost, u.haul_cost) AS cost
FROM road_edges e
CROSS JOIN range(1, 5) AS quarters(quarter)
LEFT JOIN edge_cost_updates u
  ON u.edge_id = e.edge_id
 AND epoch_us(u.changed_at) < epoch_us(TIMESTAMP '2024-01-01' + to_months(3 * quarter::INT))
QUALIFY row_number() OVER (PARTITION BY quarter, e.edge_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
