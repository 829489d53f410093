"""Batch handlers for site submissions. Each deduplicates its input, so a redelivered submission counts once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when

from haulmap.functions.geometry import (
    POINTS,
    has_finite_coordinates,
    single_point_geometry,
)
from haulmap.functions.values import MICROSECONDS_PER_DAY, utc_date
from haulmap.operators.lookup import salted_lookup
from haulmap.plans.chain import SupplyChain
from haulmap.plans.sites import (
    VertexSnapper,
    as_sites,
    is_valid_stage,
    validate_submissions,
)
from haulmap.runtime.scratch import materialize
from haulmap.sources.keyed_table import KeyedTable
from haulmap.sources.schemas import get_schema_ddl
from haulmap.sources.tables import Outputs, empty_table
from haulmap.streaming.feeds import BatchLog


class SiteRegistry:
    """Snaps valid submissions to the road network and appends them to a site table partitioned by stage."""

    _SITE = f"""submission_id bigint, submitted_at timestamp, stage string, site_id bigint,
                node bigint, geom {POINTS}, srid int"""
    _REJECT = f"{get_schema_ddl('site_submissions')}, reason string"

    def __init__(self, outputs: Outputs, vertices: DataFrame):
        self._snapper = VertexSnapper(vertices)
        self.sites = BatchLog(outputs, "registered_sites", self._SITE, ["stage"])
        self.rejected = BatchLog(outputs, "rejected_registrations", self._REJECT)

    def __call__(self, submissions: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_submissions(submissions)
        self.rejected.append(
            self.rejected.unseen(rejected_df, "submission_id", batch_id), batch_id
        )
        new_submissions = self.sites.unseen(valid_df, "submission_id", batch_id)
        self.sites.append(as_sites(new_submissions, self._snapper), batch_id)


class FarmQuotes:
    """Appends a hub and a total cost for each submitted farm; both are null if it has no complete route.

    Routes are precomputed for every vertex at startup, which costs no more than routing the existing farms.
    Each quote then only requires snapping the farm to a vertex and looking up its route.
    """

    _QUOTE = "submission_id bigint, node bigint, hub_node bigint, total_cost double"

    def __init__(
        self,
        outputs: Outputs,
        edges: DataFrame,
        facilities: DataFrame,
        vertices: DataFrame,
    ):
        self._snapper = VertexSnapper(vertices)
        farm_cols = {
            "farm_id": col("vertex_id"),
            "node": col("vertex_id"),
            "geom": single_point_geometry(),
        }
        routes = SupplyChain(
            edges, vertices.withColumns(farm_cols), facilities, vertices
        ).routes
        self._prices = routes.selectExpr("farm_node AS node", "hub_node", "total_cost")
        self.quotes = BatchLog(outputs, "farm_quotes", self._QUOTE)

    def __call__(self, submissions: DataFrame, batch_id: int) -> None:
        farms = (
            submissions.where("stage = 'farm'")
            .where(has_finite_coordinates())
            .select("submission_id", "x", "y")
        )
        new_farms = self.quotes.unseen(farms, "submission_id", batch_id)
        snapped_farms = materialize(self._snapper.snap(new_farms))
        quotes = salted_lookup(
            snapped_farms, self._prices, "node", spread_by="submission_id", how="left"
        )
        self.quotes.append(quotes, batch_id)


class DailyCounts:
    """Maintains counts by UTC submission date and stage. Late-arriving rows count towards their submission date."""

    _FACT = "submission_id bigint, submitted_on date, stage string, no_position boolean, late boolean"
    _DAY = """submitted_on date, stage string, n_submissions bigint, n_no_position bigint, n_late bigint,
              last_batch bigint"""

    def __init__(self, outputs: Outputs):
        self._counted = BatchLog(outputs, "counted_submissions", self._FACT)
        empty_df = empty_table(outputs.spark, self._DAY)
        self._table = KeyedTable(
            outputs, "daily_submissions", ["submitted_on", "stage"], empty_df
        )

    def read(self) -> DataFrame:
        """Return the current totals as ``submitted_on, stage, n_submissions, n_no_position, n_late``."""
        return self._table.read().drop("last_batch")

    def __call__(self, submissions: DataFrame, batch_id: int) -> None:
        facts = submissions.where("submitted_at IS NOT NULL").select(
            "submission_id",
            utc_date("submitted_at").alias("submitted_on"),
            when(is_valid_stage(), col("stage")).otherwise("invalid").alias("stage"),
            (~has_finite_coordinates()).alias("no_position"),
            (
                unix_micros("received_at") - unix_micros("submitted_at")
                > MICROSECONDS_PER_DAY
            ).alias("late"),
        )
        new_facts = self._counted.append(
            self._counted.unseen(facts, "submission_id", batch_id), batch_id
        )
        counts = new_facts.groupBy("submitted_on", "stage").agg(
            count("*").alias("n_submissions"),
            count_if("no_position").alias("n_no_position"),
            count_if("late").alias("n_late"),
            lit(batch_id).cast("bigint").alias("last_batch"),
        )
        self._table.merge(counts, _merge_counts)


def _merge_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``counts`` to the stored totals. Each row tracks its last applied batch, so retries are idempotent."""
    unapplied_counts = counts.join(
        stored, ["submitted_on", "stage", "last_batch"], "left_anti"
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_submissions", "n_no_position", "n_late")
    )
    grouped = stored.unionByName(unapplied_counts).groupBy("submitted_on", "stage")
    return grouped.agg(*sums, F.max("last_batch").alias("last_batch"))
