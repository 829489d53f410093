"""Split lines where other lines cross or touch them.

Candidate segment pairs come from an equi-join on grid cells. Each segment is indexed in cells of about its own size
and probes those and all coarser ones, so both long and short segments cover few cells. Identical lines are
deduplicated before matching. The intersection test is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from haulmap.functions.geometry import POINTS
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.predicates import orientation
from haulmap.runtime.columns import (
    Columns,
    to_numpy_arrays,
    build_list_array,
    to_complex_keys,
)
from haulmap.runtime.scratch import materialize_and_count, materialize, measured, spill
from haulmap.runtime.tasks import repartition_across_cores, map_batches

_SEGMENT_SCHEMA = (
    "line bigint, start double, end double, x1 double, y1 double, x2 double, y2 double"
)
_PIECE_SCHEMA = f"line bigint, piece int, length double, share double, geom {POINTS}"


def split_lines(lines: DataFrame, spacing: float) -> DataFrame:
    """Split each ``id, geom`` line into ``id, piece, length, share, geom`` rows. Lines need two or more finite points.

    Overlapping lines are split only at the ends of the overlap, and self-intersections are ignored. A split must be
    more than ``spacing`` from both the previous split and the end of the line. Pieces are numbered from 1. ``share``
    is the piece's fraction of the line's length, or 1 for a zero-length line.
    """
    lines = materialize(lines.withColumn("shape", unhex(sha2(to_json("geom"), 256))))
    shapes = lines.groupBy("shape").agg(
        F.min("id").alias("line"), any_value("geom").alias("geom")
    )
    shapes, n_shapes = materialize_and_count(shapes, spill)
    unique_lines = repartition_across_cores(shapes.drop("shape"), n_shapes)
    lines_with_offsets = unique_lines.join(
        _intersection_offsets(unique_lines), "line", "left"
    )
    pieces = map_batches(lines_with_offsets, partial(_pieces, spacing), _PIECE_SCHEMA)
    pieces = spill(pieces.join(shapes.drop("geom"), "line").drop("line"))
    return salted_lookup(lines.drop("geom"), pieces, "shape", spread_by="id").drop(
        "shape"
    )


def _intersection_offsets(lines: DataFrame) -> DataFrame:
    """Return ``line, places``: the distances along each line where intersections with other lines start and end."""
    intersections = map_batches(
        _candidate_segment_pairs(lines),
        _intersect_segments,
        "line bigint, other bigint, start double, end double",
    )
    preceding_window = (
        Window.partitionBy("line", "other")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end_columns = {
        "reach": F.max("end").over(preceding_window),
        "last": F.max("end").over(Window.partitionBy("line", "other")),
    }
    interval_starts = intersections.withColumns(max_end_columns).where(
        "reach IS NULL OR reach < start"
    )
    offsets = interval_starts.selectExpr(
        "line", "explode(array(reach, start, last)) AS place"
    )
    return offsets.groupBy("line").agg(sort_array(collect_set("place")).alias("places"))


def _candidate_segment_pairs(lines: DataFrame) -> DataFrame:
    """Return ``one, other`` once for each pair of segments from different lines whose bounding boxes intersect."""
    bbox_exprs = [
        f"{bound}({axis}1, {axis}2) AS {axis}_{bound}"
        for bound in ("least", "greatest")
        for axis in "xy"
    ]
    scale_expr = (
        "pow(4, ceil(log(4, greatest(1, abs(x2 - x1), abs(y2 - y1))))) AS own_scale"
    )
    segments = map_batches(lines, _extract_segments, _SEGMENT_SCHEMA).selectExpr(
        "*", *bbox_exprs, scale_expr
    )
    segments, metrics = measured(segments, spill, scales="collect_set(own_scale)")

    def explode_to_cells(alias: str, df: DataFrame) -> DataFrame:
        for axis in "xy":
            cells = f"explode(sequence(floor({axis}_least / scale), floor({axis}_greatest / scale)))"
            df = df.withColumn(f"cell_{axis}", expr(cells))
        return df.select(
            "scale", "cell_x", "cell_y", struct(*segments.columns).alias(alias)
        )

    scales = explode(lit(sorted(metrics["scales"])).cast("array<double>"))
    probe_segments = explode_to_cells(
        "one", segments.withColumn("scale", scales).where("scale >= own_scale")
    )
    indexed_segments = explode_to_cells(
        "other", segments.withColumn("scale", col("own_scale"))
    )
    pairs = salted_lookup(
        probe_segments, indexed_segments, "scale", "cell_x", "cell_y", spread_by="one"
    )
    for axis in "xy":
        # To avoid duplicates, keep a pair only in the cell containing the lower-left corner of the boxes' overlap.
        overlap_min = f"greatest(one.{axis}_least, other.{axis}_least)"
        overlaps = f"{overlap_min} <= least(one.{axis}_greatest, other.{axis}_greatest)"
        pairs = pairs.where(
            f"{overlaps} AND floor({overlap_min} / scale) = cell_{axis}"
        )
    is_ordered = "(one.own_scale, one.line) < (other.own_scale, other.line)"
    return pairs.where(f"one.line != other.line AND {is_ordered}").select(
        "one", "other"
    )


def _iter_measured_lines(
    lines: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each line's ID, its vertices as complex numbers, and their cumulative distances along the line."""
    points = to_complex_keys(
        *(axis.to_numpy() for axis in lines["geom"].flatten().flatten())
    )
    end_offsets = np.cumsum(lines["geom"].value_lengths().to_numpy())
    for line, vertices in zip(lines["line"].to_pylist(), np.split(points, end_offsets)):
        yield line, vertices, np.append(0, np.cumsum(np.abs(np.diff(vertices))))


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, batches):
        segments = (
            (
                [line] * (len(vertices) - 1),
                distances[:-1],
                distances[1:],
                vertices[:-1],
                vertices[1:],
            )
            for line, vertices, distances in _iter_measured_lines(batch)
        )
        line, start, end, a, b = map(np.concatenate, zip(*segments))
        yield {
            "line": line,
            "start": start,
            "end": end,
            "x1": a.real,
            "y1": a.imag,
            "x2": b.real,
            "y2": b.imag,
        }


def _intersect_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each intersecting segment pair, yield the intersection's start and end distances along both lines."""
    for batch in batches:
        left, right = (
            pa.RecordBatch.from_struct_array(batch[name]) for name in ("one", "other")
        )
        a, b, c, d = (
            to_complex_keys(*to_numpy_arrays(segments, f"x{end}", f"y{end}"))
            for segments in (left, right)
            for end in (1, 2)
        )
        # Test each endpoint against the other segment.
        endpoints = np.array([a, b, c, d])
        p = np.array([c, c, a, a])
        q = np.array([d, d, b, b])
        side = orientation(p, q, endpoints)
        axes = np.real([p, q, endpoints]), np.imag([p, q, endpoints])
        in_bounds = [
            (np.minimum(u, v) <= w) & (w <= np.maximum(u, v)) for u, v, w in axes
        ]
        crosses = (side[0] * side[1] < 0) & (side[2] * side[3] < 0)
        area_a, area_b = (
            np.abs(((d - c).conj() * (point - c)).imag) + np.finfo(float).tiny
            for point in (a, b)
        )
        points = np.array([*endpoints, a + (b - a) * (area_a / (area_a + area_b))])
        is_shared = np.array([*((side == 0) & in_bounds[0] & in_bounds[1]), crosses])
        intersects = is_shared.any(axis=0)
        for segments, other_segments, start_point, end_point in (
            (left, right, a, b),
            (right, left, c, d),
        ):
            line, start, stop = to_numpy_arrays(segments, "line", "start", "end")
            distances = np.where(
                points == end_point, stop, start + np.abs(points - start_point)
            )
            yield {
                "line": line[intersects],
                "other": to_numpy_arrays(other_segments, "line")[0][intersects],
                "start": distances.min(axis=0, where=is_shared, initial=np.inf)[
                    intersects
                ],
                "end": distances.max(axis=0, where=is_shared, initial=0)[intersects],
            }


def _pieces(spacing: float, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, batches):
        pieces = []
        for (line, points, distances), offsets in zip(
            _iter_measured_lines(batch), batch["places"].to_pylist()
        ):
            splits, total_length = [0.0], distances[-1]
            for offset in offsets or ():
                if offset - splits[-1] > spacing and total_length - offset > spacing:
                    splits.append(offset)
            endpoints = zip(
                [*splits, total_length],
                [points[0], *np.interp(splits[1:], distances, points), points[-1]],
            )
            for piece, ((start, start_point), (end, end_point)) in enumerate(
                pairwise(endpoints), 1
            ):
                interior_points = points[
                    distances.searchsorted(start, "right") : distances.searchsorted(end)
                ]
                fraction = (end - start) / total_length if total_length else 1.0
                pieces.append(
                    (
                        line,
                        piece,
                        end - start,
                        fraction,
                        [start_point, *interior_points, end_point],
                    )
                )
        *columns, lines = map(list, zip(*pieces))
        points = np.concatenate(lines)
        geom = build_list_array(
            list(map(len, lines)), {"x": points.real.copy(), "y": points.imag.copy()}
        )
        yield dict(zip(("line", "piece", "length", "share"), columns), geom=geom)
