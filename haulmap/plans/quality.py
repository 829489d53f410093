"""Data quality checks for input defects that would silently drop roads or farms from an analysis."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from haulmap.functions.geometry import has_finite_coordinates, with_position
from haulmap.functions.values import is_finite
from haulmap.operators.network import cost_column
from haulmap.operators.lookup import Salting
from haulmap.runtime.scratch import spill
from haulmap.runtime.threads import run_concurrently

_SITE_CHECKS = ("null_node", "unknown_node", "no_position")
CHECKS = {
    "road_vertices": ("no_position", "shared_position"),
    "road_edges": ("null_end", "unknown_end", "self_loop", "closed", "no_cost"),
    "farms": _SITE_CHECKS,
    "facilities": _SITE_CHECKS,
}


def failing_rows(
    road_vertices: DataFrame,
    road_edges: DataFrame,
    farms: DataFrame,
    facilities: DataFrame,
) -> DataFrame:
    """Run all ``CHECKS`` and return ``table_name, check_name, row_id`` for each failure."""
    failures = run_concurrently(
        farms.sparkSession,
        lambda: _vertex_failures(road_vertices),
        lambda: _edge_failures(road_edges, road_vertices),
        lambda: _site_failures("farms", farms, "farm_id", road_vertices),
        lambda: _site_failures("facilities", facilities, "facility_id", road_vertices),
    )
    return reduce(DataFrame.union, failures)


def quality_report(failures: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return ``table_name, check_name, n_rows, n_bad`` for each table's ``CHECKS``, including those that passed."""
    row_counts = (
        df.agg(count("*").alias("n_rows")).select(
            lit(table_name).alias("table_name"),
            explode(lit(list(CHECKS[table_name]))).alias("check_name"),
            "n_rows",
        )
        for table_name, df in tables.items()
    )
    failure_counts = failures.groupBy("table_name", "check_name").agg(
        count("*").alias("n_bad")
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(failure_counts, ["table_name", "check_name"], "left")
        .fillna(0)
    )


def _vertex_failures(vertices: DataFrame) -> DataFrame:
    duplicate_positions = spill(
        vertices.where(has_finite_coordinates())
        .groupBy("x", "y")
        .count()
        .where("count > 1")
    )
    joined = vertices.select("vertex_id", "x", "y").join(
        duplicate_positions, ["x", "y"], "left"
    )
    return _list_failures(
        "road_vertices",
        joined,
        "vertex_id",
        no_position=~has_finite_coordinates(),
        shared_position=col("count") > 1,
    )


def _edge_failures(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    cost = cost_column(edges, "haul_cost")
    return _list_failures(
        "road_edges",
        _flag_unknown(edges, "edge_id", vertices, "source_node", "target_node"),
        "edge_id",
        null_end=isnull("source_node") | isnull("target_node"),
        unknown_end=col("unknown_source_node") | col("unknown_target_node"),
        self_loop=col("source_node") == col("target_node"),
        closed=is_finite(cost) & (cost < 0),
        no_cost=~is_finite(cost),
    )


def _site_failures(
    table_name: str, sites: DataFrame, key: str, vertices: DataFrame
) -> DataFrame:
    flagged = _flag_unknown(with_position(sites), key, vertices, "node")
    return _list_failures(
        table_name,
        flagged,
        key,
        null_node=isnull("node"),
        unknown_node=col("unknown_node"),
        no_position=isnull("x"),
    )


def _flag_unknown(
    df: DataFrame, key: str, vertices: DataFrame, *node_columns: str
) -> DataFrame:
    """Add an ``unknown_<column>`` flag per node column. Only distinct unknown nodes are joined back to ``df``."""
    referenced_nodes = (
        df.select(explode(array(*node_columns)).alias("vertex_id")).dropna().distinct()
    )
    unknown_nodes = spill(
        referenced_nodes.join(vertices, "vertex_id", "left_anti").withColumn(
            "unknown", lit(True)
        )
    )
    for column, salting in [
        (column, Salting.of(df, column)) for column in node_columns
    ]:
        df = salting.join(
            df, unknown_nodes.toDF(column, f"unknown_{column}"), key, "left"
        )
    return df


def _list_failures(
    table_name: str, df: DataFrame, key: str, **failure_conditions: Column
) -> DataFrame:
    failed_check = explode(
        array(*(when(failure_conditions[check], check) for check in CHECKS[table_name]))
    )
    results = df.select(
        lit(table_name).alias("table_name"),
        failed_check.alias("check_name"),
        col(key).alias("row_id"),
    )
    return results.where("check_name IS NOT NULL")
