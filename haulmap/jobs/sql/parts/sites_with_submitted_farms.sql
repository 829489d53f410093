-- uses: stored_sites, snap_to_network
SELECT 0 AS scenario, stage, node FROM stored_sites
UNION ALL
SELECT 0, 'farm', node FROM snap_to_network
