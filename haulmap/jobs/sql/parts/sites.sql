-- uses: priced_edges, stored_sites
SELECT scenario, stage, node FROM stored_sites, (SELECT DISTINCT scenario FROM priced_edges)
