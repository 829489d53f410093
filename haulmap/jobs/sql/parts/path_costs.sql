-- uses: arcs, terminals
WITH RECURSIVE reached(scenario, seed, node, cost) USING KEY (scenario, seed, node) AS (
    SELECT DISTINCT scenario, node, node, 0::DOUBLE FROM terminals WHERE stage <> 'farm'
    UNION ALL
    SELECT r.scenario, r.seed, arcs.b, min(r.cost + arcs.cost)
    FROM reached r
    JOIN arcs ON arcs.scenario = r.scenario AND arcs.a = r.node
    LEFT JOIN recurring.reached known ON known.scenario = r.scenario AND known.seed = r.seed AND known.node = arcs.b
    WHERE known.cost IS NULL OR r.cost + arcs.cost < known.cost
    GROUP BY ALL
)
SELECT * FROM reached
