"""End-to-end job runs over a directory of tables.

Each function runs a job in a new scratch directory, including the reruns and restarts it
must tolerate, and returns the job's persisted output.
"""

import json
from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import utc_midnight
from orderloom.jobs import csv_export, extract, sample, upkeep, weather_fetch
from orderloom.jobs.market_fetch import land_series
from orderloom.jobs.provider_enrichment import enrich_from_providers
from orderloom.jobs.staged_run import StagedRun
from orderloom.jobs.weather_failures import summarize_failures_by_day
from orderloom.plans.enrichment import DELIVERY_COLUMNS, enrich_from_archives
from orderloom.plans.flow import OrderFlow
from orderloom.plans.order_times import convert_to_utc
from orderloom.plans.weather import MEASURES, get_required_weather_days
from orderloom.schemas import ENRICHED, PURCHASED_AT, SERVING, SERVING_KEY
from orderloom.sources import files
from orderloom.sources.csv_files import read_written_csv
from orderloom.sources.market_providers import ArchiveMarketProvider
from orderloom.sources.partitioned import PartitionLayout, PartitionedTable
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch, stage
from orderloom.sources.tables import Tables
from orderloom.sources.weather_providers import ArchiveWeatherProvider


def _serving_rows_since(tables: Tables, day: date) -> DataFrame:
    recent_df = OrderFlow(tables).serving.filter(
        F.col(PURCHASED_AT) >= utc_midnight(day)
    )
    return stage(recent_df, HIGH_COMPRESSION_CODEC)


def _archive_fetcher(tables: Tables) -> weather_fetch.WeatherFetcher:
    return weather_fetch.WeatherFetcher(
        ArchiveWeatherProvider(tables["weather_days"]), pause_seconds=0
    )


def export_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched CSV from five CSV inputs, forward-filling close prices in export order."""
    tables = Tables(spark, data_dir)
    scratch = Scratch(spark, "export")
    input_paths = csv_export.write_input_csvs(tables, scratch.path("inputs"))
    enrich = partial(enrich_from_archives, archives=tables)
    csv_export.export_from_csv(spark, input_paths, scratch.path("enriched"), enrich)
    return read_written_csv(spark, scratch.path("enriched"), ENRICHED)


def csv_drop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched CSV from a file drop with mixed layouts and malformed lines."""
    tables = Tables(spark, data_dir)
    scratch = Scratch(spark, "drop")
    output_path = scratch.path("enriched")
    csv_export.export_from_drop(
        tables["csv_lines"], tables, output_path, scratch.path("quarantine")
    )
    return read_written_csv(spark, output_path, ENRICHED)


def load_and_clean_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five cleaned inputs and reconcile their row counts with the raw tables."""
    raw = Tables(spark, data_dir)
    cleaned = extract.write_cleaned_inputs(raw, Scratch(spark, "extract").folder)
    return extract.reconcile_row_counts(raw, cleaned)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a staged run during enrichment, resume it, and return the final table."""

    def interrupt_enrich_stage(stage_name: str) -> None:
        if stage_name == "enrich":
            raise InterruptedError

    staged_run = StagedRun(Tables(spark, data_dir), Scratch(spark, "run").folder)
    with suppress(InterruptedError):
        staged_run.run(interrupt_enrich_stage)
    staged_run.run()
    return staged_run.final_table()


def land_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the market series for the purchase date range and add daily order counts."""
    flow = OrderFlow.read(spark, data_dir)
    scratch = Scratch(spark, "market")
    counts_df = scratch.stage(
        convert_to_utc(flow.orders).groupBy("purchase_date").count()
    )
    series_df = land_series(
        counts_df,
        ArchiveMarketProvider(flow.tables["market_closes"]),
        scratch.path("series"),
    )
    return series_df.join(
        counts_df, F.col("trade_date") == F.col("purchase_date"), "left"
    ).selectExpr("trade_date", "close_price", "COALESCE(count, 0) AS order_count")


def fetch_delivery_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the weather for every delivery zip and day from the archive-backed provider."""
    flow = OrderFlow.read(spark, data_dir)
    required_days_df = get_required_weather_days(flow.without_repeats().deliveries)
    log_path = Scratch(spark, "weather").path("log")
    return _archive_fetcher(flow.tables).fetch(required_days_df, log_path)


def refresh_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the cache as of July 2018, refresh for all orders, and report hits, misses and inserts."""
    tables = Tables(spark, data_dir)
    scratch = Scratch(spark, "weather")
    cache = weather_fetch.weather_cache(spark, scratch.path("cache"))

    def refresh(snapshot: Tables, log_name: str) -> DataFrame:
        required_days_df = get_required_weather_days(
            OrderFlow(snapshot).without_repeats().deliveries
        )
        return weather_fetch.refresh_cache(
            cache, required_days_df, _archive_fetcher(snapshot), scratch.path(log_name)
        )

    refresh(tables.landed_before(date(2018, 7, 1)), "first_log")
    return refresh(tables, "second_log")


def unnest_weather_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten logged responses to one row per request and day, quarantining malformed ones."""
    log_df = Tables(spark, data_dir)["weather_replies"]
    readings_df = weather_fetch.extract_logged_days(
        log_df, Scratch(spark, "replies").path("rejects")
    )
    coordinate_cols = ("latitude", "longitude")
    return readings_df.select(
        "request_id", "day_index", *coordinate_cols, "weather_date", *MEASURES
    )


def weather_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed weather requests and the remaining data gaps by day and cause."""
    log_df = Tables(spark, data_dir)["weather_replies"]
    return summarize_failures_by_day(
        log_df, Scratch(spark, "replies").path("lost_requests")
    )


def live_provider_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders through provider requests, served here from the stored archives.

    ``python -m orderloom enrich-live`` runs the same job against the live services.
    """
    tables = Tables(spark, data_dir)
    market_provider = ArchiveMarketProvider(tables["market_closes"])
    fetcher = _archive_fetcher(tables)
    deliveries_df = stage(OrderFlow(tables).deliveries.select(*DELIVERY_COLUMNS))
    enriched_df = enrich_from_providers(
        deliveries_df, market_provider, fetcher, Scratch(spark, "live").folder
    )
    return enriched_df.select(*ENRICHED)


def linked_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 5% sample of orders and count each order's related rows."""
    sample_tables = sample.write_sample(
        Tables(spark, data_dir), Scratch(spark, "sample").folder
    )
    return sample.count_rows_per_order(sample_tables)
