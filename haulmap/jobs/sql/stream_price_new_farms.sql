-- uses: sites_with_submitted_farms AS sites, routes, snap_to_network
SELECT submission_id, node, hub_node, total_cost
FROM snap_to_network LEFT JOIN routes ON farm_node = node
WHERE submission_id IN (SELECT submission_id FROM site_submissions WHERE stage = 'farm')
