"""Tests for splitting lines at intersections, checked against a brute-force reference using exact fractions."""

import math
import random
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest

from haulmap.functions.geometry import POINTS
from haulmap.jobs.network import split_tracks_at_crossings
from haulmap.operators.crossings import split_lines
from tests.support.compare import rows
from tests.support.inputs import NAN, create_df, write_inputs


def intersection_parameters(a, b, c, d) -> list[Fraction]:
    """Return the intersection endpoints of segments ``ab`` and ``cd`` as parameters from 0 at ``a`` to 1 at ``b``."""

    def cross_product(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    def is_on_segment(point, p, q) -> bool:
        return cross_product(p, q, point) == 0 and min(p, q) <= point <= max(p, q)

    points, axis = [a, b, c, d], a[0] == b[0]
    if denominator := cross_product(c, d, a) - cross_product(c, d, b):
        points.append(
            tuple(
                p + (q - p) * Fraction(cross_product(c, d, a), denominator)
                for p, q in zip(a, b)
            )
        )
    return [
        Fraction(p[axis] - a[axis], b[axis] - a[axis] or 1)
        for p in points
        if is_on_segment(p, a, b) and is_on_segment(p, c, d)
    ]


def reference_lengths(line: list, other_lines: list, min_spacing: float) -> list[float]:
    vertex_offsets = [0, *accumulate(math.dist(*segment) for segment in pairwise(line))]
    candidate_offsets = []
    for other_line in other_lines:
        intervals = [
            [start + float(bound(params)) * math.dist(*segment) for bound in (min, max)]
            for start, segment in zip(vertex_offsets, pairwise(line))
            for other_segment in pairwise(other_line)
            if (params := intersection_parameters(*segment, *other_segment))
        ]
        for offset in sum(intervals, []):
            if not all(
                any(start <= offset + delta <= end for start, end in intervals)
                for delta in (-1e-7, 1e-7)
            ):
                candidate_offsets.append(offset)
    split_offsets = [0]
    for offset in sorted(candidate_offsets):
        split_offsets += [offset] * (
            offset - split_offsets[-1] > min_spacing
            and vertex_offsets[-1] - offset > min_spacing
        )
    return [
        end - start for start, end in pairwise([*split_offsets, vertex_offsets[-1]])
    ]


def test_split_lines_matches_brute_force_reference(spark):
    rng = random.Random(3)

    def make_random_walk(stride: int) -> list:
        steps = [
            [stride * rng.randint(-2, 2) for _ in "xy"]
            for _ in range(rng.randint(1, 6))
        ]
        start = (2 * rng.randint(-5, 5), 2 * rng.randint(-5, 5))
        return list(
            accumulate(
                steps,
                lambda point, step: (point[0] + step[0], point[1] + step[1]),
                initial=start,
            )
        )

    lines = [
        make_random_walk(rng.choice([0, 1, 2, 2, 2, 2, 16, 300])) for _ in range(60)
    ]
    lines += [lines[1], lines[1], lines[2][::-1], [(30, 30), *lines[3][1:], (-30, 30)]]
    actual = rows(
        split_lines(
            create_df(spark, enumerate(lines), f"id bigint, geom {POINTS}"), 1.0123
        )
    )
    lengths = [
        reference_lengths(line, lines[:n] + lines[n + 1 :], 1.0123)
        for n, line in enumerate(lines)
    ]
    expected = [
        (n, k, pytest.approx(length))
        for n, piece_lengths in enumerate(lengths)
        for k, length in enumerate(piece_lengths, 1)
    ]
    assert [row[:3] for row in actual] == expected
    for (n, piece, length, _, geom), next_row in pairwise([*actual, (None, 1)]):
        assert sum(math.dist(*segment) for segment in pairwise(geom)) == pytest.approx(
            length
        )
        assert geom[-1] == (lines[n][-1] if next_row[1] == 1 else next_row[4][0])
        assert piece > 1 or geom[0] == lines[n][0]


def test_prorates_cost_by_length_and_rejects_invalid_tracks(spark, tmp_path):
    tracks = [
        (1, [(0, 0), (4, 0), (10, 0)], 20.0),
        (2, [(6, -1), (6, 5)], -1.0),
        (3, [(7, 0), (7, 0)], 3.0),
        (4, [(0, 0)], 1.0),
        (5, [(2, -2), (NAN, 2)], 1.0),
    ]
    assert rows(
        split_tracks_at_crossings(
            spark, write_inputs(tmp_path / "in", road_tracks=tracks), tmp_path
        )
    ) == [
        (1, 1, 0, 0, 6, 0, 6, 12),
        (1, 2, 6, 0, 10, 0, 4, 8),
        (2, 1, 6, -1, 6, 5, 6, None),
        (3, 1, 7, 0, 7, 0, 0, 3),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/track_pieces"), "track_id", "geom")[
        0
    ] == (1, [(0, 0), (4, 0), (6, 0)])
    rejected = rows(
        spark.read.parquet(f"{tmp_path}/rejected_tracks"), "track_id", "reason"
    )
    assert rejected == [(4, "too_few_points"), (5, "invalid_point")]
    assert (
        split_tracks_at_crossings(spark, write_inputs(tmp_path / "none")).collect()
        == []
    )
