-- uses: stored_sites, snap_to_network
SELECT 0 AS scenario, stage, node FROM stored_sites
UNION ALL
SELECT DISTINCT 0, 'candidate', node
FROM snap_to_network JOIN site_submissions USING (submission_id)
WHERE stage = 'hub' AND node NOT IN (SELECT node FROM facilities WHERE stage = 'hub' AND node IS NOT NULL)
