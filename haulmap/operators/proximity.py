"""Cluster points by distance connectivity, without enumerating all pairs of nearby points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, expr

from haulmap.functions.geometry import squared_distance
from haulmap.operators.components import connected_components
from haulmap.operators.lookup import Salting, salted_lookup
from haulmap.runtime.scratch import materialize, spill

# Just over the square root of 2, so that any two points in the same cell are within the radius.
CELLS_PER_RADIUS = 1.415
# Width, in radii, of the tiles used as the join key for pairing cells. A tile holds at most 49 cells.
TILE_RADII = 4


def proximity_groups(points: DataFrame, key: str, radius: float) -> DataFrame:
    """Add a ``group`` column: the minimum ``key`` among the points reachable in hops of at most ``radius``.

    ``points`` must have finite ``x`` and ``y`` and a unique integer ``key``. Points are first aggregated into
    fully connected grid cells, so a dense cluster reduces to a few cells. Bounding boxes or extreme points
    determine connectivity for most cell pairs; only the remaining pairs need a point-level comparison, which
    is limited to points within ``radius`` of the other cell's bounding box.
    """
    cell_size = radius / CELLS_PER_RADIUS
    cell = expr(f"(rint(x / {cell_size}D) AS i, rint(y / {cell_size}D) AS j)")
    points = materialize(points.hint("rebalance")).withColumn("cell", cell)
    cells = materialize(_summarise_cells(points, key))

    is_confirmed = exists(
        "a.rim",
        lambda p: exists("b.rim", lambda q: squared_distance(p, q) <= radius * radius),
    )
    pairs = spill(_candidate_cell_pairs(cells, radius).withColumn("sure", is_confirmed))
    link_exprs = ["a.id AS a", "b.id AS b", "floor(a.cell.i) AS area"]
    verified_links = (
        _filter_connected_pairs(pairs.where("NOT sure"), points, radius)
        .selectExpr(*link_exprs)
        .distinct()
    )
    groups = connected_components(
        pairs.where("sure").selectExpr(*link_exprs).union(verified_links)
    )
    grouped_cells = cells.join(groups, expr("id = node"), "left").selectExpr(
        "cell", "nvl(component, id) AS group"
    )
    return salted_lookup(points, grouped_cells, "cell", spread_by=key).drop("cell")


def _summarise_cells(points: DataFrame, key: str) -> DataFrame:
    """Return each ``cell`` with its ``id``, bounding ``box`` and ``rim`` (extreme points in eight directions)."""
    extreme_exprs = (
        f"{agg}_by((x, y), {axis})"
        for agg in ("min", "max")
        for axis in ("x", "y", "x + y", "x - y")
    )
    return points.groupBy("cell").agg(
        F.min(key).alias("id"),
        expr("(min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax) AS box"),
        expr(f"array_distinct(array({', '.join(extreme_exprs)})) AS rim"),
    )


def _candidate_cell_pairs(cells: DataFrame, radius: float) -> DataFrame:
    """Return the unique cell pairs ``a, b`` whose bounding boxes are within ``radius`` of each other.

    Each cell is indexed by the tile of its box's lower left corner, and probes only toward lower x.
    """
    tile = TILE_RADII * radius
    pad_hi = 1.01 * radius
    pad_lo = 2 * radius
    probe_cells = cells.selectExpr(
        "struct(*) AS a",
        f"explode(sequence(floor((box.xmin - {pad_lo}) / {tile}), floor(box.xmin / {tile}))) AS u",
        f"explode(sequence(floor((box.ymin - {pad_lo}) / {tile}), floor((box.ymax + {pad_hi}) / {tile}))) AS v",
    )
    tile_index = cells.selectExpr(
        "struct(*) AS b",
        f"floor(box.xmin / {tile}) AS u",
        f"floor(box.ymin / {tile}) AS v",
    )
    return (
        probe_cells.join(tile_index, ["u", "v"])
        .where("(b.box.xmin, b.id) < (a.box.xmin, a.id)")
        .where(_boxes_within("a.box", "b.box", radius))
        .select("a", "b")
    )


def _filter_connected_pairs(
    pairs: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Return each pair once per distinct point in cell ``a`` that is within ``radius`` of a point in cell ``b``."""
    locations = points.select("cell", "x", "y").distinct()
    locations = spill(
        locations.selectExpr(
            "cell", "(x AS xmin, y AS ymin, x AS xmax, y AS ymax) AS spot"
        )
    )
    salting = Salting.of(locations, "cell")

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        cell_points = salting.join(
            locations, pairs.select("a", "b", f"{side}.cell"), "spot"
        )
        return cell_points.where(_boxes_within("spot", f"{other_side}.box", radius))

    # Salt the join to handle skew: split a dense cell's points across tasks and replicate its targets to each.
    targets = get_candidate_points("b", "a").selectExpr(
        "a.cell", "b.id AS b_id", "spot AS target"
    )
    targets = salting.repeat(targets).withColumnsRenamed(
        {"cell": "a_cell", "_salt": "a_salt"}
    )
    join_cond = expr(
        "cell = a_cell AND _salt = a_salt AND b.id = b_id"
    ) & _boxes_within("spot", "target", radius)
    return salting.deal(get_candidate_points("a", "b"), "spot").join(
        targets, join_cond, "left_semi"
    )


def _boxes_within(box1: str, box2: str, radius: float) -> Column:
    dx, dy = (
        f"greatest({box1}.{axis}min - {box2}.{axis}max, {box2}.{axis}min - {box1}.{axis}max, 0)"
        for axis in "xy"
    )
    return expr(f"{dx} * {dx} + {dy} * {dy}") <= radius * radius
