-- uses: path_costs, terminals
SELECT p.scenario, o.stage AS from_stage, d.stage AS to_stage, o.node AS origin, d.node AS destination, p.cost,
       o.n_sites
FROM path_costs p
JOIN terminals o ON o.scenario = p.scenario AND o.node = p.node
JOIN terminals d ON d.scenario = p.scenario AND d.node = p.seed
