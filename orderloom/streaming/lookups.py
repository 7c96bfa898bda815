"""Lookup tables for the incremental load, bucketed so that each batch can prune partitions.

Items and customers are copied into tables hash-partitioned by key. Both sources are append-only
and cleaning removes duplicates, so a copy is refreshed by appending unprocessed input files. If a
previously processed file is modified or deleted, the copy is rebuilt.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.flow import OrderFlow
from orderloom.schemas import TABLES
from orderloom.session import map_concurrently
from orderloom.sources import files
from orderloom.sources.partitioned import PartitionedTable, build_hash_layout
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Tables
from orderloom.streaming.sinks import DEFAULT_BUCKETS

_FILE_VERSION = """CONCAT_WS(
    ' ', _metadata.file_name, _metadata.file_size, UNIX_MILLIS(_metadata.file_modification_time)
)"""


@dataclass(frozen=True)
class OrderLookups:
    """An order flow with materialized centroids and bucketed item and customer tables."""

    flow: OrderFlow
    items: PartitionedTable
    customers: PartitionedTable
    centroids: DataFrame

    @classmethod
    def refresh(
        cls, flow: OrderFlow, folder: str, num_buckets: int = DEFAULT_BUCKETS
    ) -> "OrderLookups":
        """Refresh the lookup tables in ``folder``. Unchanged inputs are listed but not read."""
        loaders = [
            lambda: _load_bucketed_table(
                flow.tables, "raw_order_items", "order_id", folder, num_buckets
            ),
            lambda: _load_bucketed_table(
                flow.tables, "raw_customers", "customer_id", folder, num_buckets
            ),
            lambda: _load_centroids(flow, f"{folder}/centroids"),
        ]
        return cls(
            flow, *map_concurrently(flow.tables.spark, lambda loader: loader(), loaders)
        )

    def flow_for(self, orders_df: DataFrame) -> OrderFlow:
        """Build a flow for materialized, cleaned orders that reads only the buckets they need."""
        tables = self.flow.tables.replacing(
            raw_order_items=self.items.read_for(orders_df).select(*self.items.schema),
            raw_customers=self.customers.read_for(orders_df).select(
                *self.customers.schema
            ),
        )
        flow = OrderFlow(tables, self.flow.zone, self.flow.day_zone)
        flow.centroids = self.centroids
        return flow.restricted_to(orders_df)


class _InputFileTracker:
    """Tracks a source table's current files and those from which a result was last built.

    Either list is None if unknown, for example when the table is supplied as a DataFrame.
    """

    def __init__(self, tables: Tables, name: str, result_path: str):
        self._spark = tables.spark
        self._folder = f"{result_path}_inputs"
        manifests = [
            n for n in files.children(self._spark, self._folder) if n.endswith(".json")
        ]
        self._next_record = f"{self._folder}/{len(manifests):09d}.json"
        self.before = self.now = None
        if manifests:
            self.before = json.loads(
                files.read_text(self._spark, f"{self._folder}/{manifests[-1]}")
            )
        if name not in tables.overrides:
            files_df = self._spark.read.format("binaryFile").load(
                f"{tables.folder}/{name}.parquet"
            )
            self.now = sorted(
                version for (version,) in files_df.selectExpr(_FILE_VERSION).collect()
            )

    def added(self) -> list[str] | None:
        """Return the new files, or None if previously processed files may have changed."""
        if (
            self.before is None
            or self.now is None
            or not set(self.before) <= set(self.now)
        ):
            return None
        return sorted(set(self.now) - set(self.before))

    def record(self) -> None:
        """Write a manifest marking the current input files as processed."""
        files.write_text(self._spark, self._next_record, json.dumps(self.now))


def _load_bucketed_table(
    tables: Tables, name: str, key: str, folder: str, num_buckets: int
) -> PartitionedTable:
    # Batches read entire buckets, so sorting would not enable any data skipping.
    layout = replace(build_hash_layout(key, num_buckets), sort_by=())
    bucketed_table = PartitionedTable(
        tables.spark, f"{folder}/{name}", TABLES[name], layout
    )
    tracker = _InputFileTracker(tables, name, bucketed_table.path)
    if (new_files := tracker.added()) is None:
        bucketed_table.replace_all(tables[name])
        tracker.record()
    elif new_files:
        bucketed_table.append(
            tables[name].filter(F.expr(_FILE_VERSION).isin(new_files))
        )
        tracker.record()
    return bucketed_table


def _load_centroids(flow: OrderFlow, path: str) -> DataFrame:
    tracker = _InputFileTracker(flow.tables, "raw_geolocation", path)
    if tracker.added() != []:
        materialize(flow.centroids, path)
        tracker.record()
    return flow.tables.spark.read.schema(flow.centroids.schema).parquet(path)
