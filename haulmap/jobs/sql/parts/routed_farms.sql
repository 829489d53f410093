-- uses: placed_farms, routes
SELECT * FROM placed_farms JOIN routes ON farm_node = node
