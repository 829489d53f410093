SELECT *, greatest(harvest_kg, 0) AS kg,
       if(isfinite(geom[1].x) AND isfinite(geom[1].y), geom[1].x, NULL) AS x,
       if(isfinite(geom[1].x) AND isfinite(geom[1].y), geom[1].y, NULL) AS y
FROM farms
