-- uses: legs
SELECT farm_id, node,
       CASE WHEN node IS NULL THEN 'no_node' WHEN a.leg IS NULL THEN 'no_hub' WHEN b.leg IS NULL THEN 'no_mill'
            WHEN c.leg IS NULL THEN 'no_roaster' ELSE 'no_exporter' END AS reason,
       coalesce(c.destination, b.destination, a.destination, node) AS last_node
FROM farms
LEFT JOIN legs a ON a.leg = 1 AND a.origin = node
LEFT JOIN legs b ON b.leg = 2 AND b.origin = a.destination
LEFT JOIN legs c ON c.leg = 3 AND c.origin = b.destination
LEFT JOIN legs d ON d.leg = 4 AND d.origin = c.destination
WHERE d.leg IS NULL
