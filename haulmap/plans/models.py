"""Models for imputing edge costs, estimating total costs of unrouted farms, and clustering farms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    grouping_id,
    isnan,
    isnull,
    least,
    lit,
    nullif,
    percentile_approx,
    struct,
    when,
    width_bucket,
)

from haulmap.functions.geometry import with_position
from haulmap.functions.values import open_cost
from haulmap.operators.nearest import NeighbourIndex
from haulmap.runtime.scratch import materialize_and_count, spill

# Labelled rows whose id is a multiple of this value are held out for model evaluation.
HOLD_OUT_EVERY = 5

Centres = list[tuple[float, float]]


def is_held_out(key: str) -> Column:
    """Return whether a labelled row belongs to the test set."""
    return col(key) % HOLD_OUT_EVERY == 0


def predict_edge_costs(training_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` to ``edges``, fitted on the valid costs in ``training_edges``.

    Hauling is priced by distance, so the model uses the median cost per metre of each road class. An edge
    without a valid length falls back to its class's cost per minute, then to the class's median cost.
    Classes with no training rows fall back to the same three medians computed across all classes.
    """
    quantities = {
        "per_metre": nullif(open_cost("length_m"), lit(0.0)),
        "per_minute": nullif(open_cost("travel_min"), lit(0.0)),
        "per_road": lit(1.0),
    }
    medians = struct(
        *(
            percentile_approx(col("haul_cost") / quantities[rate], 0.5).alias(rate)
            for rate in quantities
        )
    )
    rates = spill(
        training_edges.rollup("road_class").agg(
            medians.alias("_rates"), grouping_id().alias("overall")
        )
    )
    class_rates = rates.where("overall = 0").selectExpr(
        "road_class AS _class", "_rates"
    )

    estimates = [
        col("_rates")[rate] * quantity for rate, quantity in quantities.items()
    ]
    if global_rates := rates.where("overall = 1").select("_rates.*").first():
        estimates += [
            lit(global_rates[rate]) * quantity for rate, quantity in quantities.items()
        ]
    return (
        edges.join(class_rates, expr("road_class <=> _class"), "left")
        .withColumn("predicted_cost", coalesce(*map(open_cost, estimates), lit(0.0)))
        .drop("_class", "_rates")
    )


def impute_edge_costs(edges: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` and ``role``: train, test, missing (null or NaN cost) or closed."""
    role = (
        when(isnull("haul_cost") | isnan("haul_cost"), "missing")
        .when(open_cost("haul_cost").isNull(), "closed")
        .when(is_held_out("edge_id"), "test")
        .otherwise("train")
    )
    edges = edges.withColumn("role", role)
    return predict_edge_costs(edges.where("role = 'train'"), edges)


def fill_missing_costs(imputed_edges: DataFrame) -> DataFrame:
    """Replace each missing ``haul_cost`` with its prediction and flag the row with ``is_imputed``."""
    return (
        imputed_edges.withColumn("is_imputed", col("role") == "missing")
        .withColumn("haul_cost", expr("if(is_imputed, predicted_cost, haul_cost)"))
        .drop("role", "predicted_cost")
    )


def estimate_farm_costs(farms: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Return ``farm_id, role, actual_cost, predicted_cost`` for held-out and unrouted farms.

    ``farms`` must contain ``farm_id``, ``geom`` and ``total_cost`` (null if unrouted). The prediction is the
    median total cost of the k nearest training farms. Costs are discontinuous at the boundaries between
    hubs, and the median preserves discontinuities that the mean would smooth out.
    """
    role = (
        when(isnull("total_cost"), "unrouted")
        .when(is_held_out("farm_id"), "test")
        .otherwise("train")
    )
    points = (
        with_position(farms)
        .where("x IS NOT NULL")
        .select("farm_id", role.alias("role"), "x", "y", "total_cost")
    )
    training_index = NeighbourIndex(
        points.where("role = 'train'").drop("role"), ["farm_id"], n_neighbours
    )
    median_expr = "get(sort_array(neighbours.total_cost), int(size(neighbours) / 2))"
    return training_index.join(points.where("role != 'train'")).selectExpr(
        "farm_id",
        "role",
        "total_cost AS actual_cost",
        f"coalesce({median_expr}, 0D) AS predicted_cost",
    )


def cluster_farms(
    farms: DataFrame, grid_size: int = 5, tolerance_m: float = 10.0
) -> DataFrame:
    """Return ``farm_id, x, y, cluster_id, centre_x, centre_y`` for up to ``grid_size ** 2`` spatial clusters.

    Runs k-means until no centroid moves by more than ``tolerance_m``. The cell centroids of a uniform grid are
    used instead if they fit better, so a poor initialization can never do worse than that baseline.
    """
    points, n_farms = materialize_and_count(
        with_position(farms)
        .where("x IS NOT NULL")
        .select("farm_id", "x", "y")
        .hint("rebalance")
    )
    centroids = [(0.0, 0.0)]
    if n_farms:
        _, centroids = min(
            _grid_centres(points, grid_size),
            _kmeans_centres(points, grid_size**2, tolerance_m),
        )
    candidates_sql = ", ".join(
        f"(hypot(x - {x}D, y - {y}D) AS distance, {cluster_id} AS cluster_id, {x}D AS centre_x, {y}D AS centre_y)"
        for cluster_id, (x, y) in enumerate(sorted(centroids))
    )
    assignments = points.withColumn(
        "nearest", expr(f"array_min(array({candidates_sql}))")
    )
    return assignments.select(
        "farm_id",
        "x",
        "y",
        "nearest.cluster_id",
        "nearest.centre_x",
        "nearest.centre_y",
    )


def _kmeans_centres(
    points: DataFrame, k: int, tolerance_m: float
) -> tuple[float, Centres]:
    """Fit k-means and return the within-cluster sum of squares and the centroids."""
    features = points.select(array_to_vector(array("x", "y")).alias("features"))
    model = KMeans(k=k, maxIter=2**31 - 1, tol=tolerance_m, seed=1).fit(features)
    return model.summary.trainingCost, [
        tuple(centroid.tolist()) for centroid in model.clusterCenters()
    ]


def _grid_centres(points: DataFrame, grid_size: int) -> tuple[float, Centres]:
    """Bucket points into a uniform grid and return the within-cell sum of squares and the cell centroids."""
    bounds = points.agg(
        *(array(F.min(axis), F.max(axis)).alias(axis) for axis in "xy")
    ).first()
    buckets = (
        least(width_bucket(axis, *map(lit, bounds[axis]), grid_size), lit(grid_size))
        for axis in "xy"
    )
    aggregates = expr("(avg(x), avg(y)) AS centre"), expr(
        "count(*) * (var_pop(x) + var_pop(y)) AS error"
    )
    cells = points.groupBy(*buckets).agg(*aggregates).collect()
    return sum(cell.error for cell in cells), [tuple(cell.centre) for cell in cells]
