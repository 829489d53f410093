import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, last, lead, lit, struct, when

from haulmap.operators.lookup import Salting, salted_lookup
from haulmap.operators.network import with_endpoint_values
from haulmap.operators.ordered import OrderedGroups, top_n_rows
from haulmap.operators.spatial_blocks import SpatialBlocks
from haulmap.plans.chain import SupplyChain
from haulmap.plans.edge_costs import rejected_updates
from haulmap.plans.flows import detour_ratios
from haulmap.plans.hubs import options_from
from haulmap.plans.routing import chain_legs
from haulmap.plans.sites import find_duplicate_farms
from tests.support.compare import rows
from tests.support.inputs import create_df


@pytest.mark.parametrize("group", [[], ["key"]])
def test_sliced_windows_match_native_window_functions(spark, task_rows, group):
    task_rows(10)
    rng = random.Random(8)
    values = [
        (rng.choice([1, 1, 1, 2, n]), n or None, rng.choice([None, 1, 2]), n % 5)
        for n in range(200)
    ]
    df = create_df(spark, values, "key int, time int, value int, amount int")
    ordered = OrderedGroups.of(df, group, ["time"])
    assert ordered.sliced.where("key = 1").select("_slice").distinct().count() > 2

    window = Window.partitionBy(*group).orderBy("time")
    sparse_col = when(col("time") % 70 == 9, col("time"))
    expected = df.select(
        "*",
        F.sum("amount").over(Window.partitionBy(*group)),
        F.sum("amount").over(window),
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
        last(sparse_col, ignorenulls=True).over(window),
    )
    actual = (
        ordered.with_totals(amount=col("amount"))
        .with_previous("before", "value")
        .with_next("after", "value")
    )
    added_cols = ("total_amount", "running_amount", "before", "after", "latest")
    assert rows(
        actual.with_latest("latest", sparse_col).rows, *df.columns, *added_cols
    ) == rows(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, task_rows, how):
    task_rows(10)
    df = create_df(
        spark,
        [(n, [7, 7, n, None][n % 4]) for n in range(200)],
        "id bigint, key bigint",
    )
    lookup_df = create_df(
        spark, [(key, -key) for key in range(100)], "key bigint, value bigint"
    )
    assert rows(salted_lookup(df, lookup_df, "key", spread_by="id", how=how)) == rows(
        df.join(lookup_df, "key", how)
    )


def test_salting_distributes_skewed_and_null_keys(spark):
    df = create_df(
        spark, [(n, [7, None, n][n % 3]) for n in range(3000)], "id bigint, key bigint"
    )
    salted_df = Salting.of(df, "key").deal(df, "id")
    assert salted_df.count() == 3000
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0]
        < 3000 / 8
    )


@pytest.fixture
def without_broadcasts(spark, task_rows):
    task_rows(1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_partition_fraction(df) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / 6000


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_node_position_or_road_does_not_skew_partitions(spark):
    key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    farms = spark.range(6000).selectExpr(
        "id AS farm_id", f"{key} AS node", "'' AS farm_name"
    )
    farms = farms.withColumn("geom", expr("array((100D * node AS x, 0D AS y))"))
    chain = SupplyChain(
        create_df(spark, [], "road_edges"), farms, create_df(spark, [], "facilities")
    )
    assert (
        max_partition_fraction(
            chain.join_farms(spark.range(6000).toDF("node"), how="left")
        )
        < 1 / 3
    )
    assert 0 < max_partition_fraction(find_duplicate_farms(farms, 5)) < 1 / 3
    updates = farms.selectExpr(
        "farm_id AS update_id", "node AS edge_id", "current_timestamp() AS changed_at"
    )
    assert (
        max_partition_fraction(
            rejected_updates(updates, spark.range(3).toDF("edge_id"))
        )
        < 1 / 3
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_leg_or_road_destination_does_not_skew_partitions(spark):
    first_legs = spark.range(6000).selectExpr(
        "0 AS scenario",
        "1 AS leg",
        "id AS origin",
        "if(id % 3 = 0, 7, id) AS destination",
        "1D AS cost",
    )
    second_legs = first_legs.withColumn("leg", lit(2))
    stages = ("farm", "hub", "mill")
    vertices = spark.range(6000).selectExpr(
        "id AS vertex_id", "double(id) AS x", "0D AS y"
    )
    farms = spark.range(6000).selectExpr(
        "id AS farm_id", "id AS node", "array((0D AS x, 0D AS y)) AS geom"
    )
    chain = SupplyChain(
        create_df(spark, [], "road_edges"),
        farms,
        create_df(spark, [], "facilities"),
        stages=stages,
    )
    choices = first_legs.selectExpr(
        "leg", "origin", "array((cost, destination AS source)) AS choices"
    )
    roads = first_legs.selectExpr(
        "origin AS edge_id", "origin AS a", "destination AS b"
    )
    for joined in (
        chain_legs(first_legs.union(second_legs), stages),
        options_from(chain, choices, second_legs),
        detour_ratios(first_legs, vertices),
        with_endpoint_values(roads, vertices.drop("y")),
    ):
        assert joined.count() == 6000
        assert max_partition_fraction(joined) < 1 / 3


def test_blocks_stay_balanced_when_leaves_are_subdivided_in_tasks(spark, monkeypatch):
    monkeypatch.setattr("haulmap.operators.spatial_blocks.LEVELS_AT_ONCE", 2)
    monkeypatch.setattr("haulmap.operators.spatial_blocks.INLINE_DEPTH", 3)
    points = spark.range(1920).selectExpr(
        "exp(hash(id) / 1e9) AS x", "hash(id, 1) / 1e9 AS y"
    )
    sizes = points.groupBy(SpatialBlocks.fit(points, 1920, 32).block()).count()
    assert rows(sizes) == [(block, 60) for block in range(32)]


@pytest.mark.parametrize("n_task_rows", [None, 10])
def test_top_n_rows_is_independent_of_task_row_limit(spark, task_rows, n_task_rows):
    task_rows(n_task_rows)
    values = [(n % 3, n * 37 % 101) for n in range(100)]
    assert (
        rows(top_n_rows(create_df(spark, values, "a int, b int"), ["a", "b"], 40))
        == sorted(values)[:40]
    )
