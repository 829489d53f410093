SELECT * FROM road_vertices WHERE isfinite(x) AND isfinite(y)
