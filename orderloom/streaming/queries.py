"""Queries that run the incremental jobs over a directory of historical tables.

The data is replayed in batches. The job exits after each batch and restarts from its
checkpoint. Each query returns the job's final output table.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.clock import to_instant, utc_midnight
from orderloom.jobs.upkeep import backfill
from orderloom.plans.flow import OrderFlow
from orderloom.schemas import LANDED_AT, PURCHASED_AT, ROW_NO, SERVING
from orderloom.session import map_concurrently
from orderloom.sources.partitioned import PartitionedTable
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch
from orderloom.sources.tables import Tables
from orderloom.streaming import dimensions, matches, orders, totals
from orderloom.streaming.lookups import OrderLookups
from orderloom.streaming.replay import StreamReplay, run_replays
from orderloom.streaming.sinks import BatchLog

_BY_ROW = (ROW_NO,)
_BY_ARRIVAL = (LANDED_AT, ROW_NO)


def _replay_and_read_table(
    job: Callable[..., PartitionedTable | BatchLog],
    order: Sequence[str],
    *source_dfs: DataFrame
) -> DataFrame:
    spark = source_dfs[0].sparkSession
    scratch = Scratch(spark, "stream")
    replays = map_concurrently(
        spark,
        lambda df: StreamReplay(df, order, Scratch(spark, "feed").folder),
        source_dfs,
    )
    run_job = partial(job, path=scratch.path("table"), checkpoint=scratch.path("state"))
    table = run_replays(replays, run_job)
    return table.read().select(*table.schema)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table by enriching each batch's newly delivered orders."""
    flow = OrderFlow.read(spark, data_dir)
    lookups = OrderLookups.refresh(flow, Scratch(spark, "lookups").folder)
    job = partial(orders.load_new_orders, lookups=lookups)
    return _replay_and_read_table(job, _BY_ROW, flow.tables["raw_orders"])


def stream_first_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first complete delivered row, emitted once on arrival."""
    orders_df = Tables(spark, data_dir)["raw_orders"]
    return _replay_and_read_table(orders.emit_delivered_orders, _BY_ROW, orders_df)


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest status and whether it is ready for the incremental load."""
    return _replay_and_read_table(
        orders.track_statuses, _BY_ROW, Tables(spark, data_dir)["raw_orders"]
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, incomplete deliveries, invalid timestamps and late order rows per day."""
    return _replay_and_read_table(
        orders.monitor_feed, _BY_ARRIVAL, Tables(spark, data_dir)["raw_orders"]
    )


def stream_late_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller totals incrementally from the order and item streams."""
    tables = Tables(spark, data_dir)
    source_dfs = tables["raw_orders"], tables["raw_order_items"]
    return _replay_and_read_table(totals.keep_seller_totals, _BY_ROW, *source_dfs)


def stream_seller_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item counts and revenue per seller and landing date, excluding duplicates."""
    items_df = Tables(spark, data_dir)["raw_order_items"]
    return _replay_and_read_table(totals.keep_daily_revenue, _BY_ROW, items_df).select(
        *totals.DAILY_REVENUE_SCHEMA
    )


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching item and delivered order rows that landed within the join window."""
    tables = Tables(spark, data_dir)
    source_dfs = tables["raw_order_items"], tables["raw_orders"]
    return _replay_and_read_table(matches.emit_matches, _BY_ARRIVAL, *source_dfs)


def stream_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zip dimension incrementally from geolocation points."""
    points_df = Tables(spark, data_dir)["raw_geolocation"]
    return _replay_and_read_table(dimensions.keep_centroids, _BY_ROW, points_df)


def stream_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather per location and day, merged from streamed provider replies."""
    replies_df = Tables(spark, data_dir)["weather_replies"]
    cache_df = _replay_and_read_table(
        dimensions.keep_weather_cache, ("logged_at", "request_id"), replies_df
    )
    return cache_df.select(*dimensions.WEATHER_CACHE_SCHEMA)
