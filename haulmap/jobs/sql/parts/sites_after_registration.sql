-- uses: stored_sites, register_sites
SELECT scenario, stage, node FROM stored_sites, range(2) AS scenarios(scenario)
UNION ALL
SELECT 1, stage, node FROM register_sites
