SELECT 'farm' AS stage, farm_id AS site_id, node, geom FROM farms
UNION ALL
SELECT stage, facility_id, node, geom FROM facilities WHERE stage IN ('hub', 'mill', 'roaster', 'exporter')
