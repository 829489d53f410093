"""Road costs over time. Each edge uses its latest update by ``changed_at``, breaking ties by highest ``update_id``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct, when

from haulmap.functions.values import first_failed_check, open_cost
from haulmap.operators.lookup import salted_lookup
from haulmap.operators.ordered import OrderedGroups
from haulmap.runtime.scratch import spill
from haulmap.runtime.tasks import task_count

UPDATE_COLUMNS = ("changed_at", "update_id", "haul_cost")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return ``edge_id`` and the ``UPDATE_COLUMNS`` of the latest update for each edge."""
    valid = updates.where("edge_id IS NOT NULL AND changed_at IS NOT NULL")
    return (
        valid.groupBy("edge_id")
        .agg(F.max(struct(*UPDATE_COLUMNS)).alias("latest"))
        .select("edge_id", "latest.*")
    )


def init_update_columns(edges: DataFrame) -> DataFrame:
    """Initialize ``update_id`` and ``changed_at`` to null, and set ``haul_cost`` to null for closed edges."""
    null_columns = {
        "update_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp"),
    }
    return edges.withColumns({"haul_cost": open_cost("haul_cost"), **null_columns})


def merge_updates(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge ``latest_updates`` into edges prepared by ``init_update_columns``, ignoring stale updates."""
    joined = edges.join(
        latest.select("edge_id", struct(*UPDATE_COLUMNS).alias("_new")),
        "edge_id",
        "left",
    )
    return _merge_newer_update(joined)


def _merge_newer_update(joined: DataFrame) -> DataFrame:
    is_newer = expr("(_new.changed_at, _new.update_id) > (changed_at, update_id)")
    latest = when(is_newer, col("_new")).otherwise(struct(*UPDATE_COLUMNS))
    merged = {
        "haul_cost": open_cost(latest.haul_cost),
        "update_id": latest.update_id,
        "changed_at": latest.changed_at,
    }
    return joined.withColumns(merged).drop("_new")


def apply_edge_updates(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the edge table with all ``updates`` applied."""
    return merge_updates(init_update_columns(edges), latest_updates(updates))


def edges_as_of(
    edges: DataFrame, updates: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Return an edge snapshot as of each cutoff (exclusive). All share a single join with bounded task sizes."""
    update = struct(*UPDATE_COLUMNS)
    n_partitions = task_count(edges.sparkSession, edges.count())
    aggs = (
        F.max(when(col("changed_at") < cutoff, update)).alias(f"at_{i}")
        for i, cutoff in enumerate(cutoffs)
    )
    latest = (
        updates.where("edge_id IS NOT NULL")
        .groupBy("edge_id")
        .agg(struct(*aggs).alias("_new"))
    )
    edges, latest = (
        df.repartition(n_partitions, "edge_id")
        for df in (init_update_columns(edges), latest)
    )
    joined = spill(edges.join(latest, "edge_id", "left"))
    return [
        _merge_newer_update(joined.withColumn("_new", col(f"_new.at_{i}")))
        for i in range(len(cutoffs))
    ]


def rejected_updates(updates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updates that cannot be applied, with a ``reason`` column."""
    unmatched = updates.select("edge_id").distinct().join(edges, "edge_id", "left_anti")
    unmatched = unmatched.withColumn("unknown", lit(True))
    flagged = salted_lookup(
        updates, unmatched, "edge_id", spread_by="update_id", how="left"
    )
    reason = first_failed_check(
        no_edge=isnull("edge_id"),
        no_time=isnull("changed_at"),
        unknown_edge=col("unknown"),
    )
    return flagged.select(*updates.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def cost_history(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 cost history: ``edge_id, version, haul_cost, valid_from, valid_to``.

    Validity periods are contiguous, and the cost is null while an edge is closed. Updates that leave the cost
    unchanged do not create a new version.
    """
    changes = updates.where("changed_at IS NOT NULL").groupBy("edge_id", "changed_at")
    changes = changes.agg(max_by("haul_cost", "update_id")).join(
        edges, "edge_id", "left_semi"
    )
    states = edges.selectExpr(
        "edge_id", "timestamp(NULL) AS valid_from", "haul_cost"
    ).union(changes)
    periods = (
        OrderedGroups.of(
            states.withColumn("haul_cost", open_cost("haul_cost")),
            ["edge_id"],
            ["valid_from"],
        )
        .with_previous("previous", "haul_cost")
        .where("previous IS NULL OR NOT previous.haul_cost <=> haul_cost")
        .with_totals(periods=lit(1))
        .with_next("next", "valid_from")
    )
    return periods.rows.selectExpr(
        "edge_id",
        "int(running_periods) AS version",
        "haul_cost",
        "valid_from",
        "next.valid_from AS valid_to",
    )
