"""Tests that an analysis does not repeat work that scales with the number of farms."""

import numpy as np
import pytest

from haulmap.analysis import FARM_COSTS, OUTPUTS, AnalysisRun
from haulmap.operators import alpha_shapes, idw
from haulmap.operators.grid import Grid
from haulmap.plans.chain import SupplyChain
from tests.operators.test_rasters import (
    make_clustered_points,
    make_samples,
    reference_idw,
)
from tests.support.compare import rows
from tests.support.inputs import create_df, write_inputs
from tests.test_analysis import EDGES, FACILITIES, FARMS


def test_full_run_uses_two_joins_and_matches_run_without_farm_tables(
    spark, tmp_path, monkeypatch
):
    chain = SupplyChain.read(
        spark,
        write_inputs(tmp_path, road_edges=EDGES, farms=FARMS, facilities=FACILITIES),
    )
    join_calls = []
    original_joined = SupplyChain._joined
    monkeypatch.setattr(
        SupplyChain,
        "_joined",
        lambda *args: join_calls.append(args) or original_joined(*args),
    )
    full_run = AnalysisRun(chain, run_id="trial", raster_size=(4, 3)).write()
    assert len(join_calls) == 2
    assert full_run.read(FARM_COSTS).count() == 5

    derived_outputs = [name for name in OUTPUTS if not name.startswith("farm_")]
    partial_run = AnalysisRun(chain, run_id="trial", raster_size=(4, 3)).write(
        derived_outputs
    )
    for name in derived_outputs:
        assert full_run.read(name).columns == partial_run.read(name).columns
        assert rows(full_run.read(name)) == rows(partial_run.read(name)) != []


def test_idw_uses_smaller_boxes_for_dense_samples_without_losing_precision(
    spark, monkeypatch
):
    points = make_clustered_points(30_000, height=3000.0)
    box_sizes = []
    layout_cls = idw.BoxLayout
    monkeypatch.setattr(
        idw,
        "BoxLayout",
        lambda side, *extents: box_sizes.append(side) or layout_cls(side, *extents),
    )
    samples = make_samples(spark, points.tolist())
    grid = Grid(samples.extent, 20, 20)
    cells = rows(idw.interpolate(samples, grid), "x", "y", "value")
    expected = [reference_idw(points, x, y, idw.Weighting())[1] for x, y, _ in cells]
    assert len(cells) == 400 and np.array(cells)[:, 2] == pytest.approx(
        expected, rel=1e-10
    )
    assert max(box_sizes) < 4 * grid.width / grid.nx


@pytest.mark.parametrize("alpha", [None, 900.0])
def test_large_alpha_shape_drops_interior_edges_within_each_task(
    spark, task_rows, monkeypatch, alpha
):
    coords = (np.random.default_rng(5).random((6_000, 2)) * 1_000).tolist()
    points = create_df(
        spark, [(1, *point) for point in coords], "group bigint, x double, y double"
    )
    expected = alpha_shapes.alpha_shapes(points, alpha).first()
    edge_counts = []
    original_border = alpha_shapes._border

    def border_spy(sides, *args, **kwargs):
        edge_counts.append(sides.count())
        return original_border(sides, *args, **kwargs)

    task_rows(3_000)
    monkeypatch.setattr(alpha_shapes, "_border", border_spy)
    assert alpha_shapes.alpha_shapes(points, alpha).first() == expected
    assert edge_counts[0] < expected.n_triangles
