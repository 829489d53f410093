-- uses: build_track_topology
SELECT scenario, edge_id, source_node, target_node, haul_cost AS cost
FROM road_edges, range(2) AS scenarios(scenario)
UNION ALL
SELECT 1, track_id,
       coalesce(source_vertex, -(hash(source_x, source_y) >> 1)::BIGINT),
       coalesce(target_vertex, -(hash(target_x, target_y) >> 1)::BIGINT),
       haul_cost
FROM build_track_topology JOIN road_tracks USING (track_id)
