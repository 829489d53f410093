-- uses: edges_by_formula AS priced_edges, routes
SELECT * EXCLUDE (scenario) FROM routes
