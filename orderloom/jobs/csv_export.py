"""End-to-end pipeline from CSV inputs to the enriched CSV export."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import LOCAL_ZONE
from orderloom.plans import csv_drop
from orderloom.plans.cleaning import ITEM_RULE, ORDER_RULE, clean
from orderloom.plans.enrichment import DELIVERY_COLUMNS, CloseRule
from orderloom.plans.flow import OrderFlow
from orderloom.plans.market import with_carried_close
from orderloom.plans.totals import repartition_by_order
from orderloom.schemas import (
    ENRICHED,
    ESTIMATED_DELIVERY,
    RAW_INPUTS,
    ROW_NO,
    SERVING_KEY,
    source_columns,
)
from orderloom.session import map_concurrently
from orderloom.sources import files
from orderloom.sources.csv_files import read_input_csv, write_csv
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch
from orderloom.sources.tables import Tables

PREVIEW_ROWS = 3

log = logging.getLogger(__name__)


class _ObservedRowCounter:
    """Counts ``rows`` with an Observation during an action, avoiding an extra file scan."""

    def __init__(self, df: DataFrame):
        self._unobserved = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count("*").alias("rows"))

    def count(self) -> int:
        """Return the row count. Call this only after the action has run."""
        try:
            return self._observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # Spark prunes a plan branch, including its metrics, once it is known to be empty.
            return self._unobserved.count()


class _KeyRowCounter:
    """Counts ``rows`` by their distinct ``keys``, for actions that may not scan every row."""

    def __init__(self, df: DataFrame, keys: DataFrame):
        self.rows = df
        self._keys = keys

    def count(self) -> int:
        """Return the number of distinct keys."""
        return self._keys.distinct().count()


@contextmanager
def _log_on_failure(job: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.exception("%s failed", job)
        raise


def export_from_csv(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output_path: str,
    enrich: Callable[..., DataFrame],
    with_close: CloseRule = with_carried_close,
    multiline: bool = True,
    zone: str = LOCAL_ZONE,
) -> None:
    """Clean five CSV inputs and write the enriched orders as CSV, sorted by order and seller.

    Args:
        input_paths: a file or directory for each name in ``RAW_INPUTS``.
        output_path: the output directory; any existing export is overwritten.
        enrich: ``enrich_from_archives`` or ``enrich_from_providers``, with its sources bound.
        with_close: the closing price rule for purchases on non-trading days.
        multiline: whether quoted input values may contain line breaks.
        zone: the time zone of the orders' local timestamps.
    """

    def read_and_clean(
        name: str,
    ) -> tuple[_ObservedRowCounter, _ObservedRowCounter | _KeyRowCounter]:
        schema = source_columns(RAW_INPUTS[name])
        raw_df = read_input_csv(
            spark, input_paths[name], schema, [ESTIMATED_DELIVERY], multiline
        )
        raw_counter = _ObservedRowCounter(raw_df)
        if name == ORDER_RULE.table:
            # The join with items stops scanning orders after the last one with a matching item.
            keys = raw_df.filter(ORDER_RULE.is_usable()).select(*ORDER_RULE.key)
            return raw_counter, _KeyRowCounter(clean(raw_counter.rows), keys)
        return raw_counter, _ObservedRowCounter(
            clean(
                repartition_by_order(raw_counter.rows)
                if name == ITEM_RULE.table
                else raw_counter.rows
            )
        )

    with _log_on_failure("CSV export"), Scratch(
        spark, "export", HIGH_COMPRESSION_CODEC
    ) as scratch:
        counters = dict(
            zip(RAW_INPUTS, map_concurrently(spark, read_and_clean, RAW_INPUTS))
        )
        cleaned_dfs = {
            name: cleaned_counter.rows
            for name, (_, cleaned_counter) in counters.items()
        }
        flow = OrderFlow.of_cleaned(Tables(spark, overrides=cleaned_dfs), zone)
        # No aggregate depends on sellers, so they are cleaned and counted in a separate action.
        deliveries, _ = map_concurrently(
            spark,
            scratch.stage,
            [flow.deliveries.select(*DELIVERY_COLUMNS), flow.sellers],
        )
        for name, (raw_counter, cleaned_counter) in counters.items():
            log.info(
                "%s: %d rows read, %d kept",
                name,
                raw_counter.count(),
                cleaned_counter.count(),
            )
        _write_export(enrich(deliveries, with_close=with_close), output_path)


def export_from_drop(
    lines_df: DataFrame, archives: Tables, output_path: str, quarantine_path: str
) -> None:
    """Export enriched orders from a drop of mixed CSV files and quarantine invalid lines."""
    with _log_on_failure("drop export"), Scratch(archives.spark, "drop") as scratch:
        parsed_df = csv_drop.parse_lines(
            lines_df, csv_drop.extract_file_headers(lines_df)
        ).filter("is_data")
        text_if_invalid = F.when(F.isnotnull("problem"), F.col("line_text"))
        parsed_df = scratch.stage(parsed_df.withColumn("line_text", text_if_invalid))
        invalid_df = parsed_df.filter("problem IS NOT NULL").selectExpr(
            "file_name", ROW_NO, "problem AS reason", "line_text"
        )
        invalid_df.write.mode("overwrite").parquet(quarantine_path)
        flow = OrderFlow(archives.replacing(**csv_drop.split_by_role(parsed_df)))
        _write_export(flow.enriched, output_path)


def write_input_csvs(
    tables: Tables, folder: str, codec: str | None = None
) -> dict[str, str]:
    """Write the five raw tables as CSV in source order and return their paths by table name."""
    paths = {name: f"{folder}/{name}" for name in RAW_INPUTS}

    def write_table(name: str) -> None:
        df = tables[name]
        sorted_df = df.orderBy(ROW_NO) if ROW_NO in df.columns else df
        write_csv(
            sorted_df.select(*source_columns(RAW_INPUTS[name])), paths[name], codec
        )

    map_concurrently(tables.spark, write_table, paths)
    return paths


def _write_export(enriched_df: DataFrame, path: str) -> None:
    write_csv(enriched_df.select(*ENRICHED).orderBy(*SERVING_KEY), path)
    log.info(
        "wrote %s, starting with:\n%s",
        path,
        _preview_export(enriched_df.sparkSession, path),
    )


def _preview_export(spark: SparkSession, path: str) -> str:
    """Return the header and first rows of a sorted export without a full scan."""
    lines: list[str] = []
    part_files = [
        f"{path}/{name}"
        for name in files.children(spark, path)
        if name.startswith("part-")
    ]
    # File names differ only in their part numbers, so a longer name means a later part.
    for part_file in sorted(part_files, key=len):
        header, *rows = [
            line for (line,) in spark.read.text(part_file).take(1 + PREVIEW_ROWS)
        ]
        lines = (lines or [header]) + rows
        if len(lines) > PREVIEW_ROWS:
            break
    return "\n".join(lines[: 1 + PREVIEW_ROWS])
