-- uses: legs
SELECT a.scenario, a.origin AS farm_node, b.origin AS hub_node, c.origin AS mill_node, d.origin AS roaster_node,
       d.destination AS exporter_node, a.cost AS cost_farm_hub, b.cost AS cost_hub_mill,
       c.cost AS cost_mill_roaster, d.cost AS cost_roaster_exporter, a.cost + b.cost + c.cost + d.cost AS total_cost
FROM legs a
JOIN legs b ON b.scenario = a.scenario AND b.leg = 2 AND b.origin = a.destination
JOIN legs c ON c.scenario = a.scenario AND c.leg = 3 AND c.origin = b.destination
JOIN legs d ON d.scenario = a.scenario AND d.leg = 4 AND d.origin = c.destination
WHERE a.leg = 1
