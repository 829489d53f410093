-- uses: network_components, located_vertices
WITH placed AS (
    SELECT * FROM network_components JOIN located_vertices ON vertex_id = node
), islands AS (
    SELECT component, count(*) AS n_farms FROM network_components JOIN farms USING (node) WHERE NOT is_main GROUP BY ALL
)
SELECT islands.component, n_farms, a.node AS island_node, b.node AS main_node,
       sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS gap_m
FROM islands JOIN placed a USING (component) JOIN placed b ON b.is_main
QUALIFY row_number() OVER (PARTITION BY islands.component ORDER BY gap_m, a.node, b.node) = 1
