-- uses: choices_with_own_node AS choices, routes
SELECT * EXCLUDE (scenario) FROM routes
