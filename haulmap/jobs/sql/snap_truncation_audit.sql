-- uses: snap_to_network, located_vertices
SELECT submission_id, node AS nearest_node,
       arg_min(vertex_id, ((v.x - trunc(s.x)) ^ 2 + (v.y - trunc(s.y)) ^ 2, vertex_id)) AS registered_node
FROM snap_to_network JOIN site_submissions s USING (submission_id), located_vertices v
GROUP BY ALL HAVING nearest_node <> registered_node
