-- uses: routed_farms
SELECT farm_id, node, farm_name, district, harvest_kg, coalesce(len(geom), 0)::INT AS n_points, total_cost
FROM routed_farms
