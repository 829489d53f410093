"""Jobs that replay a recorded feed through a stream handler, as a backfill before consuming it live.

The feed is split into ``n_deliveries`` batches, and the stream stops and restarts from its checkpoint
between them. To keep processing new files, pass the same handler to ``haulmap.streaming.feeds.follow``.
Each job needs its own ``out_dir``; rerunning it with the same one resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from haulmap.functions.geometry import with_position
from haulmap.plans.chain import SupplyChain
from haulmap.sources.tables import Inputs, Outputs
from haulmap.streaming.feeds import replay_feed
from haulmap.streaming.road_costs import CurrentEdges, CurrentFarmCosts
from haulmap.streaming.submissions import DailyCounts, FarmQuotes, SiteRegistry


def stream_register_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Register sites as their submissions arrive, writing each submission exactly once."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    registry = SiteRegistry(outputs, inputs["road_vertices"])
    replay_feed(inputs, "site_submissions", registry, outputs, n_deliveries)
    return with_position(registry.sites.read()).select(
        "submission_id", "stage", "site_id", "node", "x", "y"
    )


def stream_price_new_farms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Quote a hub and a total cost for every new farm as its submission arrives."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    pricing = FarmQuotes(
        outputs, inputs["road_edges"], inputs["facilities"], inputs["road_vertices"]
    )
    replay_feed(inputs, "site_submissions", pricing, outputs, n_deliveries)
    return pricing.quotes.read().drop("batch")


def stream_daily_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Maintain daily counts of submissions, invalid positions and late arrivals per stage."""
    outputs = Outputs(spark, out_dir)
    counts = DailyCounts(outputs)
    replay_feed(
        Inputs(spark, data_dir), "site_submissions", counts, outputs, n_deliveries
    )
    return counts.read()


def stream_merge_edge_costs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Merge road cost updates into the edge table, handling late and duplicate updates."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    edges = CurrentEdges(outputs, inputs["road_edges"])
    replay_feed(inputs, "edge_cost_updates", edges, outputs, n_deliveries)
    return edges.table.read().select(
        "edge_id", "source_node", "target_node", "haul_cost", "update_id", "changed_at"
    )


def stream_refresh_farm_costs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Refresh farm costs as road costs change and roads close or reopen."""
    outputs = Outputs(spark, out_dir)
    costs = CurrentFarmCosts(outputs, SupplyChain.read(spark, data_dir))
    replay_feed(
        Inputs(spark, data_dir), "edge_cost_updates", costs, outputs, n_deliveries
    )
    return costs.table.read()
