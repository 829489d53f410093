"""Least-cost legs between consecutive stages, and the end-to-end routes built from them."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from haulmap.operators.lookup import Salting
from haulmap.operators.network import Network
from haulmap.operators.shortest_paths import OTHER_LABELS_EXPR, cheapest_sources
from haulmap.runtime.scratch import spill

# Supply chain stages, from upstream to downstream.
STAGES = ("farm", "hub", "mill", "roaster", "exporter")
FIRST_LEG = STAGES[:2]


def validate_stages(stages: Sequence[str]) -> None:
    """Raise ``ValueError`` unless there are at least two stages, all known and none repeated."""
    if unknown := [stage for stage in stages if stage not in STAGES]:
        raise ValueError(f"unknown stages {unknown}; the stages are {list(STAGES)}")
    if len(set(stages)) < max(2, len(stages)):
        raise ValueError(
            f"a chain needs two or more stages, each once, not {list(stages)}"
        )


def leg_choices(
    network: Network,
    terminals: DataFrame,
    stages: Sequence[str],
    n_choices: int,
    allow_same_node: bool = False,
) -> DataFrame:
    """Return ``scenario, leg, origin, choices`` with each origin's cheapest next-stage nodes as ``cost, source``.

    ``terminals`` contains distinct ``stage, node`` pairs. All legs are searched together, backward from
    their destinations, so the work is independent of the number of origins. Unless ``allow_same_node``
    is set, one extra label is kept as a fallback for origins that are also destinations.
    """
    origins, destinations = leg_endpoints(terminals, stages)
    labels = cheapest_sources(
        network, destinations, n_choices if allow_same_node else n_choices + 1, origins
    )
    choices_expr = (
        "labels" if allow_same_node else f"slice({OTHER_LABELS_EXPR}, 1, {n_choices})"
    )
    return labels.selectExpr(
        "scenario", "int(search) AS leg", "node AS origin", f"{choices_expr} AS choices"
    )


def first_choices(choices: DataFrame) -> DataFrame:
    """Return each origin's first choice, if any, as ``scenario, leg, origin, destination, cost``."""
    best = choices.selectExpr(
        "scenario", "leg", "origin", "inline(slice(choices, 1, 1))"
    )
    return best.selectExpr("scenario", "leg", "origin", "source AS destination", "cost")


def cheapest_legs(
    network: Network,
    terminals: DataFrame,
    stages: Sequence[str],
    allow_same_node: bool = False,
) -> DataFrame:
    """Return ``scenario, leg, origin, destination, cost`` for each origin's cheapest next-stage node.

    Ties are broken by lowest node id. With ``allow_same_node``, an origin can route to its own node
    at zero cost, even if that node is not on any road.
    """
    legs = first_choices(leg_choices(network, terminals, stages, 1, allow_same_node))
    return (
        with_same_node_legs(legs, terminals, stages, network.n_scenarios)
        if allow_same_node
        else legs
    )


def with_same_node_legs(
    legs: DataFrame, terminals: DataFrame, stages: Sequence[str], n_scenarios: int = 1
) -> DataFrame:
    """Add zero-cost legs for origins that are also destinations, then keep the cheapest option per leg and origin."""
    origins, destinations = leg_endpoints(terminals, stages)
    same_node_legs = origins.intersect(destinations).selectExpr(
        f"explode(sequence(0, {n_scenarios - 1})) AS scenario",
        "int(search) AS leg",
        "node AS origin",
        "node AS destination",
        "0D AS cost",
    )
    candidates = legs.unionByName(same_node_legs)
    best = candidates.groupBy("scenario", "leg", "origin").agg(
        expr("min((cost, destination)) AS best")
    )
    return best.select("scenario", "leg", "origin", "best.destination", "best.cost")


def trace_legs(
    network: Network, terminals: DataFrame, stages: Sequence[str], top_k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``cheapest_legs`` and parent pointers toward each node's ``top_k`` cheapest destinations.

    Pointer rows are ``block, leg, destination, node, parent, remaining``, where ``parent`` is the next hop
    from ``node`` and ``remaining`` is the cost to the destination. Ties between equal-cost paths are
    broken by fewest hops, then by lowest next-hop node id.
    """
    origins, destinations = leg_endpoints(terminals, stages)
    labels = spill(
        cheapest_sources(network, destinations, top_k, trace=True)
        .selectExpr(
            "block",
            "int(search) AS leg",
            "node",
            f"posexplode({OTHER_LABELS_EXPR}) AS (choice, label)",
        )
        .selectExpr(
            "* EXCEPT (label)",
            "label.source AS destination",
            "label.via AS parent",
            "label.cost",
        )
    )
    best = labels.where("choice = 0").join(
        origins.toDF("leg", "node"), ["leg", "node"], "left_semi"
    )
    return (
        best.selectExpr(
            "0 AS scenario", "leg", "node AS origin", "destination", "cost"
        ),
        labels.selectExpr(
            "block", "leg", "destination", "node", "parent", "cost AS remaining"
        ),
    )


def chain_legs(
    legs: DataFrame,
    stages: Sequence[str],
    first_leg: int = 1,
    keep_broken: bool = False,
) -> DataFrame:
    """Join ``legs`` into routes through ``stages``. ``first_leg`` is the number of the leg leaving the first stage.

    Returns ``scenario``, ``<stage>_node`` per stage, ``cost_<from>_<to>`` per leg and ``total_cost``.
    Incomplete routes are dropped, or null-padded from the missing leg onward if ``keep_broken`` is set. Legs are
    joined in reverse order, so the large set of first legs is joined only once. Skewed destination keys are salted.
    """
    cost_columns = [f"cost_{start}_{end}" for start, end in pairwise(stages)]
    routes = None
    salting = Salting.of(legs, "scenario", "destination") if len(stages) > 2 else None
    for index, (start, end) in reversed(list(enumerate(pairwise(stages)))):
        leg = legs.where(f"leg = {first_leg + index}").selectExpr(
            "scenario",
            f"origin AS {start}_node",
            f"destination AS {end}_node",
            f"cost AS {cost_columns[index]}",
        )
        join_type = "left" if keep_broken else "inner"
        join_keys = ("scenario", f"{end}_node")
        routes = (
            leg
            if routes is None
            else salting.on(*join_keys).join(leg, routes, f"{start}_node", join_type)
        )
    total = reduce(operator.add, map(col, cost_columns))
    return routes.select(
        "scenario",
        *(f"{stage}_node" for stage in stages),
        *cost_columns,
        total.alias("total_cost"),
    )


def explode_route_legs(routes: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Explode routes into one row per leg, adding ``leg, to_stage, origin, destination, cost, running_cost``."""
    leg_structs, cost_columns = [], []
    for leg_number, (start, end) in enumerate(pairwise(stages), 1):
        cost_columns.append(f"cost_{start}_{end}")
        leg_structs.append(
            f"({leg_number} AS leg, '{end}' AS to_stage, {start}_node AS origin, {end}_node AS destination, "
            f"{cost_columns[-1]} AS cost, {' + '.join(cost_columns)} AS running_cost)"
        )
    return routes.selectExpr("*", f"inline(array({', '.join(leg_structs)}))")


def leg_endpoints(
    terminals: DataFrame, stages: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the origins and destinations of all legs as ``search, node``, where ``search`` is the leg number."""
    stage_number = array_position(lit(list(stages)), col("stage"))
    origins = terminals.where(col("stage").isin(*stages[:-1])).select(
        stage_number.alias("search"), "node"
    )
    destinations = terminals.where(col("stage").isin(*stages[1:])).select(
        (stage_number - 1).alias("search"), "node"
    )
    return origins, destinations
