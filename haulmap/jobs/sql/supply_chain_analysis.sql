-- uses: routes
SELECT * EXCLUDE (scenario) FROM routes
