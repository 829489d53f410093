-- uses: terminals, arcs
SELECT stage, node, n_sites, node IN (SELECT a FROM arcs WHERE a <> b) AS on_road FROM terminals
