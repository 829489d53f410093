"""Variograms and local ordinary kriging (Matheron, 1963)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, collect_list, count, expr, var_pop

from haulmap.operators.lookup import salted_lookup
from haulmap.operators.nearest import NeighbourIndex
from haulmap.runtime.columns import Columns, to_numpy_arrays, to_complex_keys
from haulmap.runtime.scratch import materialize, spill

# Dense cells are split into chunks of about this many positions, and chunks are compared pairwise.
CHUNK_POSITIONS = 1_000
# Fraction of the sill always treated as noise, so near-coincident samples don't make the system singular.
MIN_NUGGET_FRACTION = 1e-6


def empirical_variogram(samples: DataFrame, lag: float, n_lags: int) -> DataFrame:
    """Compute ``lag_bin, n_pairs, mean_distance_m, semivariance`` over all pairs closer than ``lag * n_lags``.

    ``samples`` must have finite ``x, y, value``. Coincident samples are first aggregated to their count,
    mean and variance. Each position is then paired with those in the same and adjacent cells, chunk by
    chunk. Pairs are aggregated into bins map-side, so they are never materialized or shuffled.
    """
    max_distance = float(lag * n_lags)
    moments = (
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("spread"),
    )
    points = materialize(samples.groupBy("x", "y").agg(*moments))
    candidate_pairs = _candidate_point_pairs(points, max_distance).selectExpr(
        "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance",
        "a.n * b.n AS n_pairs",
        "a.n * b.n * (a.spread + b.spread + (a.mean - b.mean) * (a.mean - b.mean)) AS squares",
    )
    coincident_pairs = points.where("n > 1").selectExpr(
        "0D AS distance", "n * (n - 1) DIV 2 AS n_pairs", "spread * n * n AS squares"
    )
    return (
        candidate_pairs.where(col("distance") < max_distance)
        .unionByName(coincident_pairs)
        .groupBy((col("distance") / lag).cast("int").alias("lag_bin"))
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            expr("sum(distance * n_pairs) / sum(n_pairs) AS mean_distance_m"),
            expr("sum(squares) / sum(n_pairs) / 2 AS semivariance"),
        )
    )


def _candidate_point_pairs(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each unordered pair of points ``a, b`` in the same or adjacent grid cells exactly once."""
    points = points.selectExpr(
        f"floor(x / {cell_size}D) AS i",
        f"floor(y / {cell_size}D) AS j",
        "struct(*) AS spot",
    )
    cells = spill(
        points.groupBy("i", "j").agg(
            ceil(count("*") / CHUNK_POSITIONS).alias("n_chunks")
        )
    )
    chunks = materialize(
        salted_lookup(points, cells, "i", "j", spread_by="spot")
        .groupBy("i", "j", expr("pmod(hash(spot.x, spot.y), n_chunks) AS chunk"))
        .agg(collect_list("spot").alias("spots"))
    )
    forward_offsets = (
        "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) AS (di, dj)"
    )
    return (
        chunks.selectExpr("*", forward_offsets)
        .selectExpr(
            "i + di AS i",
            "j + dj AS j",
            "di = 0 AND dj = 0 AS same_cell",
            "spots AS visitors",
        )
        .join(cells, ["i", "j"])
        .selectExpr("*", "explode(sequence(0, n_chunks - 1)) AS chunk")
        .join(chunks, ["i", "j", "chunk"])
        .hint("rebalance")
        .selectExpr("same_cell", "explode(visitors) AS a", "explode(spots) AS b")
        .where("NOT same_cell OR a.x < b.x OR (a.x = b.x AND a.y < b.y)")
    )


@dataclass(frozen=True)
class ExponentialVariogram:
    """Variogram model with semivariance ``nugget + sill * (1 - exp(-distance / scale))``."""

    nugget: float
    sill: float
    scale: float

    def __call__(self, distance: np.ndarray) -> np.ndarray:
        return self.nugget - self.sill * np.expm1(-distance / self.scale)

    @classmethod
    def fit(
        cls, variogram: DataFrame, at: str = "mean_distance_m"
    ) -> "ExponentialVariogram":
        """Fit an empirical variogram by weighted least squares, favouring short lags with many pairs.

        ``at`` names the distance column. There are few lag bins, so they are collected to the driver.
        """
        bins = (
            variogram.where(col(at) > 0).select("n_pairs", at, "semivariance").collect()
        )
        if not bins:
            raise ValueError(
                "no two sample positions are close enough to fit a variogram"
            )
        n_pairs, distance, observed = np.array(bins, dtype=float).T
        weights = np.sqrt(n_pairs) / distance
        models = []
        for scale in distance.max() * np.geomspace(0.02, 20, 61):
            terms = np.column_stack(
                [np.ones(len(distance)), -np.expm1(-distance / scale)]
            )
            # Also fit each term on its own, to find the best fit with non-negative coefficients.
            for term_mask in ([1, 1], [0, 1], [1, 0]):
                nugget, sill = np.linalg.lstsq(
                    terms * term_mask * weights[:, None], observed * weights
                )[0].tolist()
                models.append(cls(max(nugget, 0.0), max(sill, 0.0), float(scale)))
        return min(
            models,
            key=lambda model: np.linalg.norm((model(distance) - observed) * weights),
        )


def krige(
    samples: DataFrame,
    queries: DataFrame,
    model: ExponentialVariogram,
    n_neighbours: int,
) -> DataFrame:
    """Add ``n_used``, the kriged ``value`` and its ``std_error`` to ``queries``.

    ``samples`` must have ``x, y, value`` at distinct positions. ``std_error`` is the prediction error for a
    new sample at the query location, so it includes the nugget.
    """
    points = samples.selectExpr("x", "y", "x AS at_x", "y AS at_y", "value")
    index = NeighbourIndex(points, ["at_x", "at_y"], n_neighbours)
    k = min(n_neighbours, index.n_points)
    variance = model.nugget + model.sill

    def semivariance(offset: np.ndarray) -> np.ndarray:
        return model(np.abs(offset)) / (variance or 1.0) + MIN_NUGGET_FRACTION

    def krige_batch(batch: pa.RecordBatch, neighbours: pa.ListArray) -> Columns:
        flattened = neighbours.flatten()
        x, y, value = (
            flattened.field(name).to_numpy().reshape(-1, k)
            for name in ("at_x", "at_y", "value")
        )
        offset = (
            to_complex_keys(x, y)
            - to_complex_keys(*to_numpy_arrays(batch, "x", "y"))[:, None]
        )
        matrix = np.ones((len(batch), k + 1, k + 1))
        rhs = np.ones((len(batch), k + 1, 1))
        matrix[:, :k, :k] = semivariance(offset[:, :, None] - offset[:, None, :])
        matrix[:, np.arange(k + 1), np.arange(k + 1)] = 0
        rhs[:, :k, 0] = semivariance(offset)
        weights = np.linalg.solve(matrix, rhs)
        return {
            "n_used": neighbours.value_lengths(),
            "value": (weights[:, :k, 0] * value).sum(axis=1),
            "std_error": np.sqrt(
                np.maximum((weights * rhs).sum(axis=(1, 2)), 0) * variance
            ),
        }

    return index.summarise(
        queries, krige_batch, "n_used int, value double, std_error double"
    )
