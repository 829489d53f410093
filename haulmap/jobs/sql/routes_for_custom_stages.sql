-- uses: choices
SELECT a.origin AS farm_node, unnest([1, 2]) AS leg, unnest(['mill', 'exporter']) AS to_stage,
       unnest([a.origin, b.origin]) AS origin, unnest([a.destination, b.destination]) AS destination,
       unnest([a.cost, b.cost]) AS cost, unnest([a.cost, a.cost + b.cost]) AS running_cost
FROM choices a JOIN choices b ON b.origin = a.destination
WHERE a.from_stage = 'farm' AND a.to_stage = 'mill' AND a.place = 1
  AND b.from_stage = 'mill' AND b.to_stage = 'exporter' AND b.place = 1
