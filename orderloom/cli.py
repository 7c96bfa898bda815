"""The command line: one command per job, and one that runs any named query."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import QUERIES
from orderloom.functions.clock import LOCAL_ZONE
from orderloom.jobs import csv_export, database_load, upkeep
from orderloom.jobs.gate import GatedTable
from orderloom.jobs.live_export import ExportConfig, export_from_providers
from orderloom.jobs.provider_enrichment import MAX_FAILURE_RATE, enrich_from_providers
from orderloom.jobs.sample import write_sample
from orderloom.jobs.serving_table import GRAINS, by_period, serving_table
from orderloom.jobs.staged_run import StagedRun
from orderloom.jobs.warehouse_load import LoadConfig, load_warehouse
from orderloom.jobs.weather_fetch import WeatherFetcher
from orderloom.plans.enrichment import DELIVERY_COLUMNS, enrich_from_archives
from orderloom.plans.flow import OrderFlow
from orderloom.plans.market import CLOSE_RULES
from orderloom.schemas import ENRICHED, ORDERS, RAW_INPUTS, TABLES
from orderloom.session import build_session
from orderloom.sources.csv_files import read_raw_csv_lines
from orderloom.sources.database import Database
from orderloom.sources.market_providers import DEFAULT_SYMBOL, LiveMarketProvider
from orderloom.sources.partitioned import PartitionedTable
from orderloom.sources.scratch import stage
from orderloom.sources.tables import Tables
from orderloom.sources.weather_providers import ARCHIVE_URL, LiveWeatherProvider
from orderloom.streaming import dimensions, matches, orders, totals
from orderloom.streaming.lookups import OrderLookups
from orderloom.streaming.runs import read_inbox
from orderloom.streaming.sinks import DEFAULT_BUCKETS

_INCREMENTAL_JOBS = {
    "delivered-orders": (orders.emit_delivered_orders, ["raw_orders"]),
    "order-status": (orders.track_statuses, ["raw_orders"]),
    "feed-quality": (orders.monitor_feed, ["raw_orders"]),
    "seller-totals": (totals.keep_seller_totals, ["raw_orders", "raw_order_items"]),
    "daily-revenue": (totals.keep_daily_revenue, ["raw_order_items"]),
    "item-matches": (matches.emit_matches, ["raw_order_items", "raw_orders"]),
    "zip-centroids": (dimensions.keep_centroids, ["raw_geolocation"]),
    "weather-cache": (dimensions.keep_weather_cache, ["weather_replies"]),
}
_BUCKETED_JOBS = ("order-status", "seller-totals", "item-matches")
_PATH_OPTIONS = {
    "data-dir": "folder of input tables, each <name>.parquet",
    "archives": "folder with market_closes.parquet and weather_days.parquet",
    "output": "folder to write; only the exports replace an earlier result",
    "table": "the serving table",
    "archive": "the table of expired rows",
    "drop": "folder of CSV files of any kind and layout",
    "quarantine": "where bad lines are written",
    "config": "JSON file with the settings of the job",
    "folder": "where the job keeps its work between runs",
    "inbox": "folder in which Parquet files of orders arrive",
    "inboxes": "folder with an inbox of Parquet files per input table, named after it",
    "checkpoint": "where the stream saves its progress",
}


def _open_serving_table(
    spark: SparkSession, path: str, args: Namespace
) -> PartitionedTable:
    return serving_table(spark, path, by_period(args.grain))


def _build_flow_and_gated_table(
    spark: SparkSession, args: Namespace
) -> tuple[OrderFlow, GatedTable | None]:
    tables = Tables(spark, args.data_dir)
    if not args.gate:
        return OrderFlow(tables), None
    config = replace(LoadConfig.read(spark, args.gate), serving_path=args.table)
    return OrderFlow(tables, config.time_zone), config.gated_table(spark)


def _build_live_enricher(
    spark: SparkSession, args: Namespace
) -> Callable[..., DataFrame]:
    return partial(
        enrich_from_providers,
        market=LiveMarketProvider(spark, args.symbol),
        weather=WeatherFetcher(
            LiveWeatherProvider(args.weather_url, args.time_zone, args.max_concurrent)
        ),
        folder=args.folder,
        max_failed_share=args.max_failed_share,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its result or write it as Parquet."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Turn the five CSV inputs into the enriched CSV."""
    if args.archives:
        enrich = partial(enrich_from_archives, archives=Tables(spark, args.archives))
    else:
        enrich = _build_live_enricher(spark, args)
    input_paths = {name: getattr(args, name) for name in RAW_INPUTS}
    close_rule = CLOSE_RULES[args.close_rule]
    csv_export.export_from_csv(
        spark,
        input_paths,
        args.output,
        enrich,
        close_rule,
        args.multiline,
        args.time_zone,
    )


def _export_live(spark: SparkSession, args: Namespace) -> None:
    """Run the configured CSV export against the live services; an outage keeps the old export."""
    export_from_providers(spark, ExportConfig.read(spark, args.config))


def _export_drop(spark: SparkSession, args: Namespace) -> None:
    """Turn a drop of mixed CSV files into the enriched CSV."""
    lines_df = read_raw_csv_lines(spark, args.drop)
    csv_export.export_from_drop(
        lines_df, Tables(spark, args.archives), args.output, args.quarantine
    )


def _enrich_live(spark: SparkSession, args: Namespace) -> None:
    """Enrich the input tables from the live market and weather services."""
    flow = OrderFlow(Tables(spark, args.data_dir), args.time_zone)
    deliveries = stage(flow.deliveries.select(*DELIVERY_COLUMNS))
    _build_live_enricher(spark, args)(deliveries).select(*ENRICHED).write.parquet(
        args.output
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Check the enriched rows and load the serving table."""
    load_warehouse(spark, LoadConfig.read(spark, args.config))


def _load_new_orders(spark: SparkSession, args: Namespace) -> None:
    """Add the orders that have arrived since the last run to the serving table."""
    flow, gated_table = _build_flow_and_gated_table(spark, args)
    lookups = OrderLookups.refresh(flow, f"{args.checkpoint}/lookups", args.buckets)
    orders_stream = read_inbox(spark, args.inbox, ORDERS)
    if gated_table:
        orders.load_new_orders_with_quality_gate(
            orders_stream, lookups, gated_table, args.checkpoint
        )
    else:
        orders.load_new_orders(orders_stream, lookups, args.table, args.checkpoint)


def _run_incremental_job(spark: SparkSession, args: Namespace) -> None:
    """Bring an incrementally kept table up to date with its inboxes."""
    job, input_tables = _INCREMENTAL_JOBS[args.job]
    streams = [
        read_inbox(spark, f"{args.inboxes}/{name}", TABLES[name])
        for name in input_tables
    ]
    bucket_options = {"buckets": args.buckets} if args.job in _BUCKETED_JOBS else {}
    job(*streams, args.output, args.checkpoint, **bucket_options)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the serving rows of the input tables into the serving table."""
    flow, gated_table = _build_flow_and_gated_table(spark, args)
    if gated_table:
        gated_table.load(flow, "merge")
    else:
        actions_df = upkeep.merge_updates(
            _open_serving_table(spark, args.table, args), stage(flow.serving)
        )
        actions_df.groupBy("merge_action").count().show()


def _run_staged(spark: SparkSession, args: Namespace) -> None:
    """Run the flow in stored stages, resuming after a stop."""
    StagedRun(Tables(spark, args.data_dir), args.folder).run()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of UTC purchase dates in the serving table."""
    flow, gated_table = _build_flow_and_gated_table(spark, args)
    upkeep.backfill(
        flow,
        gated_table or _open_serving_table(spark, args.table, args),
        args.first,
        args.last,
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old rows from the serving table to an archive."""
    tables = _open_serving_table(spark, args.table, args), _open_serving_table(
        spark, args.archive, args
    )
    upkeep.archive_expired(*tables, args.as_of, args.years)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the serving table's small files."""
    _open_serving_table(spark, args.table, args).compact()


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert the serving table into a relational database."""
    database = Database(spark, args.url, batch_size=args.batch_size)
    database_load.load_table(
        database, _open_serving_table(spark, args.table, args).read(), args.name
    )


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a repeatable sample of orders with the rows that they refer to."""
    write_sample(Tables(spark, args.data_dir), args.output, args.share, args.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=_PATH_OPTIONS[option]
            )
        return subparser

    query_parser = add_command("query", _run_query, "data-dir")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("--output", metavar="PATH", help=_PATH_OPTIONS["output"])

    export_parser = add_command("export-csv", _export_csv, "output")
    for name in RAW_INPUTS:
        flag = name.removeprefix("raw_").replace("_", "-")
        export_parser.add_argument(
            f"--{flag}", dest=name, required=True, metavar="PATH"
        )
    source_group = export_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--archives", metavar="PATH", help=_PATH_OPTIONS["archives"]
    )
    source_group.add_argument(
        "--live",
        dest="folder",
        metavar="PATH",
        help="ask the live services, caching in PATH",
    )
    export_parser.add_argument("--close-rule", choices=CLOSE_RULES, default="carried")
    export_parser.add_argument(
        "--multiline", action=argparse.BooleanOptionalAction, default=True
    )

    add_command("export-drop", _export_drop, "drop", "archives", "output", "quarantine")
    enrich_parser = add_command(
        "enrich-live", _enrich_live, "data-dir", "folder", "output"
    )
    for subparser in (export_parser, enrich_parser):
        subparser.add_argument(
            "--max-concurrent", type=int, default=LiveWeatherProvider.max_concurrent
        )
        subparser.add_argument(
            "--max-failed-share", type=float, default=MAX_FAILURE_RATE
        )
        subparser.add_argument("--weather-url", default=ARCHIVE_URL)
        subparser.add_argument(
            "--symbol", default=DEFAULT_SYMBOL, help="the stock index"
        )
        subparser.add_argument(
            "--time-zone", default=LOCAL_ZONE, help="of the orders' wall times"
        )
    add_command("export-live", _export_live, "config")

    add_command("load", _load, "config")
    load_new_parser = add_command(
        "load-new-orders", _load_new_orders, "inbox", "data-dir", "table", "checkpoint"
    )
    follow_parser = add_command(
        "follow", _run_incremental_job, "inboxes", "output", "checkpoint"
    )
    follow_parser.add_argument("job", choices=_INCREMENTAL_JOBS)
    for subparser in (load_new_parser, follow_parser):
        subparser.add_argument(
            "--buckets", type=int, default=DEFAULT_BUCKETS, help="of order ids"
        )
    add_command("staged-run", _run_staged, "data-dir", "folder")

    backfill_parser = add_command("backfill", _backfill, "data-dir", "table")
    backfill_parser.add_argument(
        "--first", type=date.fromisoformat, required=True, metavar="DATE"
    )
    backfill_parser.add_argument(
        "--last", type=date.fromisoformat, required=True, metavar="DATE"
    )
    archive_parser = add_command("archive", _archive, "table", "archive")
    archive_parser.add_argument(
        "--as-of", type=date.fromisoformat, required=True, metavar="DATE"
    )
    archive_parser.add_argument("--years", type=int, required=True)
    database_parser = add_command("load-database", _load_database, "table")
    database_parser.add_argument("--url", required=True, help="JDBC URL")
    database_parser.add_argument(
        "--name", default=database_load.DEFAULT_TABLE, help="table to fill"
    )
    database_parser.add_argument("--batch-size", type=int, default=Database.batch_size)
    merge_parser = add_command("merge", _merge, "data-dir", "table")
    compact_parser = add_command("compact", _compact, "table")
    for subparser in (
        backfill_parser,
        archive_parser,
        database_parser,
        merge_parser,
        compact_parser,
    ):
        subparser.add_argument("--grain", choices=GRAINS, default="month")
    for subparser in (backfill_parser, merge_parser, load_new_parser):
        subparser.add_argument(
            "--gate",
            metavar="PATH",
            help="check and quarantine rows as this load config says",
        )

    sample_parser = add_command("sample", _sample, "data-dir", "output")
    sample_parser.add_argument("--share", type=float, default=0.05)
    sample_parser.add_argument("--seed", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name:30} {QUERIES[name].__doc__.splitlines()[0]}" for name in QUERIES
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
