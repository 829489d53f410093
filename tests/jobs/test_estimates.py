"""Tests that approximate and heuristic jobs meet their documented guarantees."""

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from haulmap.jobs import hubs, reports, surfaces
from haulmap.plans.surfaces import krige_costs
from tests.support import graphs, shapes
from tests.support.compare import rows, run_reference_sql
from tests.support.inputs import (
    INF,
    NAN,
    create_df,
    make_lattice,
    make_random_sites,
    write_inputs,
)


@pytest.fixture(scope="module")
def routed(data_dir) -> pd.DataFrame:
    return (
        run_reference_sql("routed_farms", data_dir)
        .select(["farm_id", "exporter_node", "x", "total_cost"])
        .to_pandas()
    )


@pytest.fixture(scope="module")
def samples(data_dir) -> pd.DataFrame:
    return run_reference_sql("samples", data_dir).to_pandas()


def test_percentile_rank_error_is_within_one_percent(spark, data_dir, routed):
    quantiles = reports.cost_quantiles_approx(spark, data_dir).collect()
    assert len(quantiles) == 6 * routed.exporter_node.nunique()
    for exporter, pct, n_farms, cost in quantiles:
        totals = routed.total_cost[routed.exporter_node == exporter]
        assert n_farms == len(totals) and cost in set(totals)
        assert (
            100 * (totals < cost).mean() <= pct + 1
            and 100 * (totals <= cost).mean() >= pct - 1
        )


def test_edge_cost_imputation_halves_median_baseline_error(spark, data_dir):
    edges = pd.read_parquet(f"{data_dir}/road_edges.parquet")
    labelled = edges[np.isfinite(edges.haul_cost) & (edges.haul_cost >= 0)]
    predictions = reports.edge_cost_imputation(spark, data_dir).toPandas()
    test_set = predictions[predictions.role == "test"]
    median = labelled.haul_cost[labelled.edge_id % 5 != 0].median()
    assert set(test_set.edge_id) == set(labelled.edge_id[labelled.edge_id % 5 == 0])
    error = test_set.actual_cost - test_set.predicted_cost
    baseline = test_set.actual_cost - median
    assert error.abs().median() <= baseline.abs().median() / 2


def test_imputation_uses_fallbacks_without_test_set_leakage(spark, tmp_path):
    # Edge ID -> (cost, minutes, metres, road class).
    edges = {
        1: (20.0, 4.0, 100.0, "dirt"),
        5: (999.0, 4.0, 100.0, "dirt"),
        2: (None, 1.0, 50.0, "dirt"),
        3: (NAN, 1.0, NAN, "dirt"),
        4: (None, -1.0, INF, None),
        6: (-1.0, 1.0, 50.0, "dirt"),
    }
    input_dir = write_inputs(
        tmp_path / "in", road_edges=[(n, 1, 2, *edge) for n, edge in edges.items()]
    )
    actual = rows(reports.edge_cost_imputation(spark, input_dir, tmp_path))
    assert actual == [
        (2, "missing", None, 10),
        (3, "missing", None, 5),
        (4, "missing", None, 20),
        (5, "test", 999, 20),
    ]
    stored = rows(
        spark.read.parquet(f"{tmp_path}/imputed_edges"),
        "edge_id",
        "haul_cost",
        "is_imputed",
    )
    assert stored == [
        (1, 20, False),
        (2, 10, True),
        (3, 5, True),
        (4, 20, True),
        (5, 999, False),
        (6, -1, False),
    ]


def test_farm_cost_model_beats_median_baseline_on_test_set(spark, data_dir, routed):
    predictions = reports.farm_cost_model(spark, data_dir).toPandas()
    labelled = routed.dropna()
    test_set = predictions[predictions.role == "test"]
    median = labelled.total_cost[labelled.farm_id % 5 != 0].median()
    assert set(test_set.farm_id) == set(labelled.farm_id[labelled.farm_id % 5 == 0])
    assert len(predictions) > len(test_set) and (predictions.predicted_cost >= 0).all()
    assert (test_set.actual_cost - test_set.predicted_cost).abs().mean() <= 0.7 * (
        test_set.actual_cost - median
    ).abs().mean()


def test_clustering_assigns_nearest_centroid_and_beats_grid_baseline(spark, data_dir):
    farms = reports.farm_clusters(spark, data_dir).toPandas()
    point = farms.x + 1j * farms.y
    centre = farms.centre_x + 1j * farms.centre_y
    assert centre.nunique() == farms.cluster_id.nunique() and set(
        farms.cluster_id
    ) <= set(range(25))
    np.testing.assert_allclose(
        abs(point - centre),
        np.abs(point.to_numpy()[:, None] - centre.unique()).min(axis=1),
    )
    cells = farms.groupby([pd.cut(farms.x, 5), pd.cut(farms.y, 5)], observed=True)[
        ["x", "y"]
    ]
    assert (abs(point - centre) ** 2).sum() <= (
        (farms[["x", "y"]] - cells.transform("mean")) ** 2
    ).to_numpy().sum()


def test_colocated_farms_form_one_cluster(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, farms=[(1, 1, [(-5.0, 7.0)]), (2, 1, [(-5.0, 7.0)]), (3, 1, None)]
    )
    assert rows(reports.farm_clusters(spark, input_dir)) == [
        (1, -5, 7, 0, -5, 7),
        (2, -5, 7, 0, -5, 7),
    ]


def test_approximate_surface_is_within_one_percent_of_exact_idw(
    spark, data_dir, samples
):
    cells = surfaces.cost_surface_approx(spark, data_dir).toPandas()
    assert len(cells) == 512 * 512
    for _, row in cells.groupby("j"):
        weights = 1 / (
            (row.x.to_numpy()[:, None] - samples.x.to_numpy()) ** 2
            + (row.y.iloc[0] - samples.y.to_numpy()) ** 2
        )
        np.testing.assert_allclose(
            row.value, weights @ samples.z / weights.sum(axis=1), rtol=0.01
        )


def test_kriging_fits_samples_and_has_higher_std_error_in_unsampled_cells(
    spark, data_dir, samples
):
    cells = surfaces.kriged_cost_surface(spark, data_dir).toPandas()
    cells = cells.merge(
        run_reference_sql("surface_grid_samples", data_dir).to_pandas(), on=["i", "j"]
    )
    sampled = cells[cells.n_samples > 0]
    assert (
        len(cells) == 256 * 256
        and cells.value.between(samples.z.min(), samples.z.max()).all()
    )
    error = sampled.mean_cost - sampled.value
    baseline = sampled.mean_cost - sampled.mean_cost.median()
    assert error.abs().mean() < 0.5 * baseline.abs().mean()
    assert 0 < sampled.std_error.mean() < cells.std_error.mean()


def test_distant_outlier_does_not_affect_variogram_or_estimates(spark, samples):
    sample_points = samples[["x", "y", "z"]].to_numpy().tolist()
    targets_df = create_df(
        spark,
        [(x + 40, y - 30) for x, y, _ in sample_points[::20]],
        "x double, y double",
    )
    (before, model), (after, outlier_model) = (
        krige_costs(
            create_df(spark, points, "x double, y double, value double"),
            targets_df,
            16,
            100,
            10,
        )
        for points in (sample_points, [*sample_points, (0, 0, 9999)])
    )
    assert vars(outlier_model) == pytest.approx(vars(model))
    np.testing.assert_allclose(rows(after), rows(before), rtol=1e-6)


def test_cost_bands_cover_fine_raster_without_overlap(spark, data_dir, tmp_path):
    bands = surfaces.cost_band_polygons(spark, data_dir, tmp_path).collect()
    raster = run_reference_sql("fine_cost_surface", data_dir).to_pandas()
    cells = set(zip(raster.i, raster.j))
    n_squares = sum({(i + 1, j), (i, j + 1), (i + 1, j + 1)} <= cells for i, j in cells)
    areas = [
        shapes.signed_area(
            shapes.multipolygon_sides(shapes.parse_multipolygon(row.wkt))
        )
        for row in bands
    ]
    assert areas == pytest.approx([row.area_m2 for row in bands]) and sum(
        areas
    ) == pytest.approx(10_000 * n_squares)
    midpoints = [(row.cost_from + row.cost_to) / 2 for row in bands]
    assert np.average(midpoints, weights=areas) == pytest.approx(
        raster.value.mean(), abs=15
    )
    assert len(list(tmp_path.glob("cost_bands/band=*"))) == len(
        {row.band for row in bands}
    )


def test_balanced_assignment_respects_hub_capacity_per_component(spark, tmp_path):
    vertices, edges = make_lattice(10, seed=20, costs=(1, 2, 3, 5))
    farms, facilities = make_random_sites(vertices, seed=20)
    edges += [(900, 1, 2, 3.0), (901, 2, 3, 1.0), (902, 7, 8, 1.0)]
    farms += [(900, 1), (901, 1), (902, 2), (903, 7)]
    facilities += [(900, "hub", 2), (901, "hub", 3)]
    input_dir = write_inputs(
        tmp_path,
        road_vertices=vertices,
        road_edges=edges,
        farms=farms,
        facilities=facilities,
    )
    result = hubs.balanced_hub_assignment(spark, input_dir).toPandas()

    graph = graphs.neighbours(edges)
    node_by_farm = {farm[0]: farm[1] for farm in farms}
    path_costs = {
        node: graphs.shortest_path_costs(graph, node)
        for _, stage, node in facilities
        if stage == "hub" and node
    }
    assert sorted(result.farm_id) == [
        farm
        for farm, node in node_by_farm.items()
        if any(node in costs for costs in path_costs.values())
    ]
    assert result.cost.tolist() == [
        path_costs[hub][node_by_farm[farm]]
        for farm, hub in zip(result.farm_id, result.hub_node)
    ]
    optimal_cost = 0
    for _, component in result.groupby(
        result.hub_node.map(lambda hub: min(path_costs[hub]))
    ):
        component_hubs = [
            hub for hub in path_costs if component.hub_node.iloc[0] in path_costs[hub]
        ]
        capacity = math.ceil(2 * len(component) / len(component_hubs))
        assert (
            set(component.hub_limit) == {capacity}
            and component.hub_node.value_counts().max() <= capacity
        )
        matrix = np.array(
            [
                [path_costs[hub][node_by_farm[farm]] for hub in component_hubs]
                for farm in component.farm_id
            ]
        )
        optimal_cost += graphs.min_transport_cost(
            matrix, np.ones(len(component), dtype=int), capacity
        )
    assert result.cost.sum() <= 1.1 * optimal_cost


def test_consolidation_keeps_half_of_hubs_at_near_optimal_cost(spark, tmp_path):
    vertices, edges = make_lattice(10, seed=21, costs=(1, 2, 3, 5), density=1)
    nodes = [vertex[0] for vertex in vertices]
    mill, roaster, exporter, *hub_nodes = random.Random(21).sample(nodes, 14)
    facilities = [
        (mill, "mill", mill),
        (roaster, "roaster", roaster),
        (exporter, "exporter", exporter),
    ]
    facilities += [(node, "hub", node) for node in hub_nodes]
    input_dir = write_inputs(
        tmp_path, road_edges=edges, farms=list(enumerate(nodes)), facilities=facilities
    )
    result = hubs.hub_consolidation(spark, input_dir).toPandas()

    path_costs = {
        node: graphs.shortest_path_costs(graphs.neighbours(edges), node)
        for node in (*hub_nodes, roaster)
    }

    def compute_cost(open_hubs) -> float:
        first_legs = [
            min((path_costs[hub][node], hub) for hub in open_hubs if hub != node)
            for node in nodes
        ]
        return sum(
            cost
            + path_costs[hub][mill]
            + path_costs[roaster][mill]
            + path_costs[roaster][exporter]
            for cost, hub in first_legs
        )

    assert (
        len(result),
        result.is_kept.sum(),
        result.n_farms_after[result.is_kept].sum(),
    ) == (11, 6, 100)
    assert (result.cost_before.sum(), result.cost_after.sum()) == (
        compute_cost(hub_nodes),
        compute_cost(result.hub_node[result.is_kept]),
    )
    assert result.cost_after.sum() <= 1.03 * min(
        map(compute_cost, combinations(hub_nodes, 6))
    )


def test_consolidation_accounts_for_farms_whose_nearest_hubs_all_close(spark, tmp_path):
    # Hubs 1 to 7 are on a dead-end branch off node 0, which has 50 farms. Hub 20 is on their route to the mill;
    # hub 40 is past the mill and is cheaper for the single farm at node 41.
    edges = [(n, n, n + 1, 1.0) for n in range(7)] + [
        (20, 0, 20, 50.0),
        (21, 20, 30, 5.0),
        (40, 30, 40, 5.0),
    ]
    edges += [(41, 40, 41, 1.0), (30, 30, 31, 1.0), (31, 31, 32, 1.0)]
    facilities = [(node, "hub", node) for node in (*range(1, 8), 20, 40)]
    facilities += [(30, "mill", 30), (31, "roaster", 31), (32, "exporter", 32)]
    farms = [(n, 0) for n in range(50)] + [(50, 41)]
    input_dir = write_inputs(
        tmp_path, road_edges=edges, farms=farms, facilities=facilities
    )
    open_hubs_df = hubs.hub_consolidation(spark, input_dir, keep_share=0.1).where(
        "is_kept"
    )
    assert rows(open_hubs_df, "hub_node", "n_farms_after", "cost_after") == [
        (20, 51, 50 * 57 + 18)
    ]
