-- uses: choices
SELECT scenario, leg, origin, destination, cost
FROM choices
JOIN (VALUES (1, 'farm', 'hub'), (2, 'hub', 'mill'), (3, 'mill', 'roaster'), (4, 'roaster', 'exporter'))
    AS chain(leg, from_stage, to_stage) USING (from_stage, to_stage)
WHERE place = 1
