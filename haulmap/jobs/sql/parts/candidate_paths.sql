-- uses: sites_with_candidates AS sites, choices, legs
SELECT c.destination AS candidate_node, origin, n_sites, c.cost, legs.cost AS present
FROM choices c JOIN legs USING (origin)
WHERE from_stage = 'farm' AND to_stage = 'candidate' AND leg = 1 AND c.cost < legs.cost
