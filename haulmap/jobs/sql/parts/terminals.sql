-- uses: sites
SELECT scenario, stage, node, count(*) AS n_sites FROM sites WHERE node IS NOT NULL GROUP BY ALL
