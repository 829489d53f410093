-- uses: arcs
WITH RECURSIVE labels(node, component) USING KEY (node) AS (
    SELECT node, node FROM (SELECT vertex_id AS node FROM road_vertices UNION SELECT a FROM arcs)
    UNION ALL
    SELECT b, min(l.component)
    FROM labels l JOIN arcs ON a = l.node JOIN recurring.labels known ON known.node = b
    WHERE l.component < known.component GROUP BY b
)
SELECT *, rank() OVER (ORDER BY n_nodes DESC, component) = 1 AS is_main
FROM (SELECT *, count(*) OVER (PARTITION BY component) AS n_nodes FROM labels)
