-- uses: register_sites
SELECT DISTINCT * EXCLUDE (srid) FROM register_sites
