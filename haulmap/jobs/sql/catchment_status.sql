-- uses: hub_status
SELECT hub_node, n_farms, n_points, status FROM hub_status
