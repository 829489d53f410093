-- uses: arcs
SELECT a AS from_node, b AS to_node, min(arcs.cost) AS cost,
       arg_min(arcs.edge_id, (arcs.cost, arcs.edge_id)) AS edge_id, count(*) AS n_edges
FROM arcs WHERE a <> b GROUP BY ALL
