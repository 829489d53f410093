-- uses: located_vertices
WITH RECURSIVE usable AS (
    SELECT * FROM road_tracks
    WHERE len(geom) > 1 AND len(list_filter(geom, lambda p: isfinite(p.x) AND isfinite(p.y))) = len(geom)
), ends AS (
    SELECT DISTINCT unnest([geom[1], geom[-1]]) AS p FROM usable
), close AS MATERIALIZED (
    SELECT a.p, b.p AS q FROM ends a, ends b WHERE (a.p.x - b.p.x) ^ 2 + (a.p.y - b.p.y) ^ 2 <= 1
), linked(p, q) AS (
    SELECT p, q FROM close UNION SELECT linked.p, close.q FROM linked JOIN close ON close.p = linked.q
), junctions AS (
    SELECT p, q, arg_min(vertex_id, ((x - q.x) ^ 2 + (y - q.y) ^ 2, vertex_id)) AS vertex
    FROM (SELECT p, min(q) AS q FROM linked GROUP BY p)
    LEFT JOIN located_vertices ON (x - q.x) ^ 2 + (y - q.y) ^ 2 <= 1
    GROUP BY ALL
)
SELECT track_id, s.q.x AS source_x, s.q.y AS source_y, s.vertex AS source_vertex,
       t.q.x AS target_x, t.q.y AS target_y, t.vertex AS target_vertex,
       list_sum([sqrt((geom[n].x - geom[n + 1].x) ^ 2 + (geom[n].y - geom[n + 1].y) ^ 2) FOR n IN range(1, len(geom))])
           AS length_m
FROM usable JOIN junctions s ON s.p = geom[1] JOIN junctions t ON t.p = geom[-1]
