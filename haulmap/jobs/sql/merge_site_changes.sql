-- uses: stored_sites, snap_to_network
WITH changes AS (
    SELECT * FROM site_submissions JOIN snap_to_network USING (submission_id)
    WHERE stage IN ('farm', 'hub', 'mill', 'roaster', 'exporter') AND site_id IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stage, site_id ORDER BY submitted_at DESC, submission_id DESC) = 1
), stored AS (
    SELECT *, if(isfinite(geom[1].x) AND isfinite(geom[1].y), geom[1], NULL) AS point FROM stored_sites
)
SELECT stage, site_id, node, point.x, point.y, 'kept' AS outcome FROM stored ANTI JOIN changes USING (stage, site_id)
UNION ALL
SELECT stage, site_id, node, x, y, 'updated' FROM changes SEMI JOIN stored USING (stage, site_id)
UNION ALL
SELECT stage, site_id, node, x, y, 'inserted' FROM changes ANTI JOIN stored USING (stage, site_id)
