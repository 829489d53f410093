"""Compare the variogram that aggregates pairs by bounding box with a brute-force reference."""

import numpy as np
import pytest

from haulmap.operators import dense_variogram as module
from haulmap.operators.dense_variogram import MomentTree, dense_variogram, lag_sums
from tests.support.compare import rows
from tests.support.inputs import create_df

SAMPLE_SCHEMA = "x double, y double, value double"


def reference_variogram(samples: np.ndarray, lag: float, n_lags: int) -> list[tuple]:
    i, j = np.triu_indices(len(samples), 1)
    dx, dy, difference = (samples[i] - samples[j]).T
    lags = np.floor((distance := np.sqrt(dx * dx + dy * dy)) / lag)
    return [
        (
            lag_index,
            mask.sum(),
            np.sqrt(np.mean(distance[mask] ** 2)),
            np.mean(difference[mask] ** 2) / 2,
        )
        for lag_index in range(n_lags)
        if (mask := lags == lag_index).any()
    ]


@pytest.mark.parametrize("rows_per_task", [None, 300])
def test_matches_brute_force_for_clusters_lattices_and_outliers(
    spark, task_rows, rows_per_task
):
    task_rows(rows_per_task)
    rng = np.random.default_rng(3)
    scattered = rng.random((500, 3)) * (3_000, 1_000, 100)
    cluster = rng.random((700, 3)) * (150, 20, 5) + 400
    # The lattice spacing puts pair distances exactly on lag bin boundaries.
    lattice = [(100.0 * i, 100.0 * j, i * j) for i in range(8) for j in range(8)]
    samples = np.vstack([scattered, cluster, lattice, [(1e30, -1e30, 7)]]) + (
        250_000,
        1_250_000,
        0,
    )
    actual = rows(
        dense_variogram(create_df(spark, samples.tolist(), SAMPLE_SCHEMA), 100.0, 5)
    )
    expected = reference_variogram(samples, 100.0, 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_omits_empty_lag_bins(spark):
    samples = [(0.0, 0.0, 1.0), (3.0, 4.0, 5.0), (90.0, 0.0, 2.0)]
    actual = [
        rows(dense_variogram(create_df(spark, samples[:n], SAMPLE_SCHEMA), 2.0, 4))
        for n in (0, 1, 3)
    ]
    assert actual == [[], [], [(2, 1, 5.0, 8.0)]]


def test_work_scales_subquadratically_with_density(monkeypatch):
    original_add, n_terms = module._add, []

    def counting_add(sums, lags, *terms):
        n_terms[-1] += lags.size
        original_add(sums, lags, *terms)

    monkeypatch.setattr(module, "_add", counting_add)
    for n in (2_048, 16_384):
        n_terms.append(0)
        tree = MomentTree(*np.random.default_rng(n).random((3, n)))
        assert lag_sums(tree, tree, 0.5, 3)[0].sum() == n * (n - 1) // 2
    assert n_terms[1] < 28 * n_terms[0]
