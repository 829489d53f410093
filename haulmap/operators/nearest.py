"""Exact 2D nearest-neighbour joins that handle unbounded distances and skewed data.

If the point count is small enough, the points are broadcast and the queries are not shuffled. Otherwise
the points are partitioned into spatial blocks. Each query first searches its own block, which gives an
upper bound on the neighbour distance, and then searches only the other blocks within that bound.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    row_number,
    sort_array,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from haulmap.functions.geometry import has_finite_coordinates
from haulmap.functions.values import array_literal, as_column
from haulmap.operators.point_tree import (
    UNBOUNDED_AREA,
    Ellipse,
    PointTree,
    squared_box_distance,
)
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    table_to_columns,
    build_list_array,
)
from haulmap.runtime.scratch import materialize_and_count, materialize
from haulmap.runtime.tasks import (
    apply_per_block,
    map_batches,
    task_count,
    get_max_task_rows,
)

# Takes a batch of queries and their neighbour lists, and returns new columns for those queries.
SummaryFn = Callable[[pa.Table | pa.RecordBatch, pa.ListArray], Columns]
# Maximum number of queries whose neighbours a task holds in memory at once.
QUERIES_PER_BATCH = 10_000


class NeighbourIndex:
    """A spatial index of points that can be reused across nearest-neighbour joins.

    Args:
        points: ``x``, ``y`` and the columns to return. Rows without finite coordinates are ignored.
        order: tie-break columns for equidistant points, sorted ascending.
        k: the number of neighbours per query.
        area: the search area around each query; unbounded by default.
        owner: a column in both points and queries; points with the same value as the query are excluded.
    """

    def __init__(
        self,
        points: DataFrame,
        order: Sequence[str],
        k: int = 1,
        area: Ellipse = UNBOUNDED_AREA,
        owner: str | None = None,
    ):
        spark = points.sparkSession
        output_cols = (
            *order,
            *(name for name in points.columns if name not in ("x", "y", *order)),
        )
        self._search = _SearchSpec(tuple(order), output_cols, k, area, owner)
        fields = [
            StructField(name, points.schema[name].dataType) for name in output_cols
        ]
        neighbour_type = StructType([StructField("distance2", DoubleType()), *fields])
        self._field = StructField("neighbours", ArrayType(neighbour_type))
        self._broadcast = None

        points, self.n_points = materialize_and_count(
            points.where(has_finite_coordinates())
        )
        if self.n_points <= get_max_task_rows(spark):
            self._broadcast = spark.sparkContext.broadcast(points.toArrow())
        else:
            points, n_remaining = materialize_and_count(
                self._search.without_shadowed(points)
            )
            self._layout = SpatialBlocks.fit(
                points, n_remaining, task_count(spark, n_remaining)
            )
            self._points = points.withColumn("block", self._layout.block())
            self._boxes = _cell_bounding_boxes(self._points, self._layout)

    def join(
        self, queries: DataFrame, x: Column | str = "x", y: Column | str = "y"
    ) -> DataFrame:
        """Add a ``neighbours`` array, nearest first, with structs of ``distance2`` and the points' other columns.

        Returns exactly one row per query. Query coordinates must be finite.
        """
        return self.summarise(
            queries,
            lambda _, matches: {"neighbours": matches},
            StructType([self._field]),
            x,
            y,
        )

    def summarise(
        self,
        queries: DataFrame,
        summary_fn: SummaryFn,
        schema: StructType | str,
        x: Column | str = "x",
        y: Column | str = "y",
    ) -> DataFrame:
        """Like ``join``, but add the ``schema`` columns that ``summary_fn`` computes from the neighbours.

        Most neighbour lists are reduced in the task that finds them, which avoids transferring them.
        """
        summary_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        probes = queries.withColumns(
            {"_x": as_column(x).cast("double"), "_y": as_column(y).cast("double")}
        )
        if self._broadcast is None:
            return self._join_by_blocks(probes, summary_fn, summary_schema).drop(
                "_x", "_y", "_query", "_home"
            )
        search, points = self._search, self._broadcast

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            searcher = None
            for batch in batches:
                searcher = searcher or _LocalSearcher(points.value, search)
                yield table_to_columns(batch) | summary_fn(
                    batch, searcher.neighbours(batch)[0]
                )

        return map_batches(
            probes, search_partition, StructType([*queries.schema, *summary_schema])
        )

    def _join_by_blocks(
        self, queries: DataFrame, summary_fn: SummaryFn, summary_schema: StructType
    ) -> DataFrame:
        search, boxes = self._search, self._boxes

        def search_own_block(
            _: int, points: pa.Table, queries: pa.Table
        ) -> Iterator[Columns]:
            searcher = _LocalSearcher(points, search)
            for batch in queries.to_batches(QUERIES_PER_BATCH):
                matches, bound = searcher.neighbours(batch)
                blocks = _blocks_within(
                    boxes, *to_numpy_arrays(batch, "_x", "_y", "_home"), bound
                )
                partial = matches.take(
                    pa.array(
                        np.arange(len(matches)),
                        mask=blocks.value_lengths().to_numpy() == 0,
                    )
                )
                yield table_to_columns(batch) | summary_fn(batch, matches) | {
                    "_found": partial,
                    "_rivals": blocks,
                }

        def search_other_block(
            _: int, points: pa.Table, queries: pa.Table
        ) -> Iterator[Columns]:
            searcher = _LocalSearcher(points, search)
            for batch in queries.to_batches(QUERIES_PER_BATCH):
                yield {
                    "_query": batch["_query"],
                    "_found": searcher.neighbours(batch)[0],
                }

        def apply_summary(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                table_to_columns(batch) | summary_fn(batch, batch["_found"])
                for batch in batches
            )

        routing_cols = {
            "_query": monotonically_increasing_id(),
            "_home": self._layout.block("_x", "_y"),
        }
        queries = materialize(queries.withColumns(routing_cols))
        schema = StructType([*queries.schema, *summary_schema])
        match_field = StructField("_found", self._field.dataType)
        local_schema = StructType([*schema, match_field]).add(
            "_rivals", ArrayType(IntegerType())
        )
        local = materialize(
            self._visit(
                queries.selectExpr("*", "_home AS block"),
                search_own_block,
                local_schema,
            )
        )

        owner_cols = [search.owner] if search.owner else []
        probes = local.select(
            "_query", "_x", "_y", *owner_cols, explode("_rivals").alias("block")
        )
        remote = self._visit(
            probes, search_other_block, StructType([schema["_query"], match_field])
        )
        remote = remote.groupBy("_query").agg(
            flatten(collect_list("_found")).alias("_abroad")
        )
        top_k = F.slice(sort_array(concat("_found", "_abroad")), 1, search.k)
        cross_block = (
            local.where("size(_rivals) > 0")
            .join(remote, "_query")
            .withColumn("_found", top_k)
        )
        cross_block = map_batches(
            cross_block.drop("_rivals", "_abroad", *summary_schema.names),
            apply_summary,
            schema,
        )
        return (
            local.where("size(_rivals) = 0")
            .drop("_found", "_rivals")
            .union(cross_block)
        )

    def _visit(
        self,
        queries: DataFrame,
        search_fn: Callable[..., Iterator[Columns]],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``search_fn`` per block. For blocks with too many queries, salt them and replicate the points."""
        n_replicas = np.zeros(self._layout.n_blocks, dtype=int)
        # Safe to collect: one row per block, roughly the number of tasks in a stage.
        block, n_queries = to_numpy_arrays(
            queries.groupBy("block").count().toArrow(), "block", "count"
        )
        n_replicas[block] = -(-n_queries // get_max_task_rows(queries.sparkSession))
        offsets = array_literal(np.append(0, np.cumsum(n_replicas)).tolist(), "int")
        start = f"{offsets}[block]"
        stop = f"{offsets}[block + 1]"
        points = self._points.where(f"{stop} > {start}")
        points = points.withColumn(
            "block", expr(f"explode(sequence({start}, {stop} - 1))")
        )
        queries = queries.withColumn(
            "block", expr(f"{start} + pmod(hash(_query), {stop} - {start})")
        )
        return apply_per_block(
            search_fn,
            schema,
            max(1, int(n_replicas.sum())),
            points=points,
            queries=queries,
        )


@dataclass(frozen=True)
class _SearchSpec:
    order: tuple[str, ...]
    reported: tuple[str, ...]
    k: int
    area: Ellipse
    owner: str | None

    def without_shadowed(self, points: DataFrame) -> DataFrame:
        """Drop coincident points that can never rank in the top k, since spatial partitioning cannot split them."""
        limits = [(["x", "y"], self.k)]
        if self.owner:
            limits = [(["x", "y", self.owner], self.k), (["x", "y"], 2 * self.k)]
        for partition_cols, limit in limits:
            rank = row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*self.order)
            )
            points = (
                points.withColumn("_place", rank)
                .where(f"_place <= {limit}")
                .drop("_place")
            )
        return points


class _LocalSearcher:
    """Runs batched nearest-neighbour queries against one task's in-memory points."""

    def __init__(self, points: pa.Table, search: _SearchSpec):
        points = points.sort_by([(name, "ascending") for name in search.order])
        self.search = search
        self.reported = points.select(search.reported)
        self.tree = None
        if len(points):
            self.tree = PointTree(
                *to_numpy_arrays(points, "x", "y"),
                8 + 2 * search.k,
                self._owner(points),
            )

    def neighbours(
        self, queries: pa.Table | pa.RecordBatch
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each query's neighbours and an upper bound on the squared distance of any better match."""
        k, area = self.search.k, self.search.area
        counts = np.zeros(len(queries), dtype=int)
        index = np.zeros(0, dtype=int)
        distance2 = np.zeros(0)
        if self.tree:
            x, y = to_numpy_arrays(queries, "_x", "_y")
            with np.errstate(over="ignore"):
                counts, index, distance2 = self.tree.nearest(
                    x, y, k, area, self._owner(queries)
                )
        matches = self.reported.take(index)
        fields = {name: matches[name].combine_chunks() for name in matches.column_names}
        bound = np.full(len(queries), float(area.reach) ** 2)
        bound[counts == k] = distance2[np.cumsum(counts)[counts == k] - 1]
        return build_list_array(counts, {"distance2": distance2, **fields}), bound

    def _owner(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray | None:
        return (
            to_numpy_arrays(rows, self.search.owner)[0] if self.search.owner else None
        )


def _cell_bounding_boxes(points: DataFrame, layout: SpatialBlocks) -> np.ndarray:
    """Return the bounding box of the points in each layout cell, or NaN for an empty cell."""
    extents = (
        points.groupBy("block")
        .agg(F.min("x"), F.min("y"), F.max("x"), F.max("y"))
        .toArrow()
    )
    block, *bounds = to_numpy_arrays(extents, *extents.column_names)
    boxes = np.full((4, 2 * layout.n_blocks), np.nan)
    boxes[:, layout.n_blocks + block] = bounds
    for level in reversed(range(layout.depth)):
        cells = np.arange(2**level, 2 ** (level + 1))
        boxes[:2, cells] = np.fmin(boxes[:2, 2 * cells], boxes[:2, 2 * cells + 1])
        boxes[2:, cells] = np.fmax(boxes[2:, 2 * cells], boxes[2:, 2 * cells + 1])
    return boxes


def _blocks_within(
    boxes: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    own_block: np.ndarray,
    distance2: np.ndarray,
) -> pa.Array:
    """Return the blocks within squared distance ``distance2`` of each query, excluding its ``own_block``."""
    n_blocks = boxes.shape[1] // 2
    query = np.arange(len(x))
    cell = np.ones(len(x), dtype=int)
    for _ in range(n_blocks.bit_length() - 1):
        query = np.repeat(query, 2)
        cell = np.column_stack([2 * cell, 2 * cell + 1]).ravel()
        with np.errstate(over="ignore"):
            in_range = (
                squared_box_distance(x[query], y[query], boxes[:, cell])
                <= distance2[query]
            )
        query, cell = query[in_range], cell[in_range]
    is_other_block = cell - n_blocks != own_block[query]
    return build_list_array(
        np.bincount(query[is_other_block], minlength=len(x)),
        cell[is_other_block] - n_blocks,
    )
