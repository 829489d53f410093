-- uses: edges_by_length AS priced_edges, legs, located_vertices
SELECT origin AS farm_node, destination AS hub_node, cost AS road_m,
       sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS straight_m, cost / nullif(straight_m, 0) AS detour
FROM legs
LEFT JOIN located_vertices a ON a.vertex_id = origin
LEFT JOIN located_vertices b ON b.vertex_id = destination
WHERE leg = 1
