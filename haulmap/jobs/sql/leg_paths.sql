-- uses: legs, path_costs, undirected_arcs
WITH RECURSIVE on_cheapest_path AS MATERIALIZED (
    SELECT here.seed, arc.*
    FROM undirected_arcs arc
    JOIN path_costs here ON here.node = arc.from_node
    JOIN path_costs there ON there.node = arc.to_node AND there.seed = here.seed
    WHERE there.cost + arc.cost = here.cost
), hops(seed, node, n) USING KEY (seed, node) AS (
    SELECT DISTINCT seed, seed, 0 FROM path_costs
    UNION ALL
    SELECT DISTINCT h.seed, arc.from_node, h.n + 1
    FROM hops h
    JOIN on_cheapest_path arc ON arc.seed = h.seed AND arc.to_node = h.node
    LEFT JOIN recurring.hops known ON known.seed = h.seed AND known.node = arc.from_node
    WHERE known.n IS NULL
), onward AS MATERIALIZED (
    SELECT arc.* FROM on_cheapest_path arc JOIN hops ON hops.seed = arc.seed AND hops.node = arc.to_node
    WHERE arc.from_node <> arc.seed
    QUALIFY row_number() OVER (PARTITION BY arc.seed, from_node ORDER BY n, to_node) = 1
), walk(leg, origin, destination, step, from_node, to_node, edge_id, running_cost) AS (
    SELECT leg, origin, destination, 0, origin, origin, 0::BIGINT, 0::DOUBLE FROM legs
    UNION ALL
    SELECT leg, origin, destination, step + 1, arc.from_node, arc.to_node, arc.edge_id, running_cost + arc.cost
    FROM walk JOIN onward arc ON arc.seed = destination AND arc.from_node = walk.to_node
)
SELECT * EXCLUDE (destination) FROM walk WHERE step > 0
