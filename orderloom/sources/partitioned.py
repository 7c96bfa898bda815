"""Partitioned Parquet tables with partition-level updates.

Tables use Hive-style ``column=value`` directories that any engine can read. Concurrent writers
are not supported.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import empty_frame
from orderloom.operators.joins import anti_join
from orderloom.schemas import Schema, to_ddl
from orderloom.session import map_concurrently
from orderloom.sources import files
from orderloom.sources.scratch import build_parquet_writer

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Readers skip names that start with an underscore.
_STAGING_DIR = "_rewrites"
_READY_MARKER = "ready.json"
_PUBLISHED_MARKER = "published.json"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme and sort order.

    Attributes:
        column: the name of the partition column.
        source: the column from which the partition value is derived.
        partition_of: maps ``source`` to a plain, low-cardinality string partition value.
        sort_by: the sort order within each file, which lets filters skip row groups and pages.
    """

    column: str
    source: str
    partition_of: Callable[[Column], Column]
    sort_by: tuple[str, ...] = ()


def build_hash_layout(key: str, num_buckets: int) -> PartitionLayout:
    """Build a layout hashed and sorted by ``key``. The column name includes the bucket count."""
    return PartitionLayout(
        f"{key.removesuffix('_id')}_bucket_of_{num_buckets}",
        key,
        lambda value: F.pmod(F.xxhash64(value), num_buckets).cast("string"),
        (key,),
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path``. Writes take the ``schema`` columns; reads add the partition column.

    Merge methods evaluate their input to find the affected partitions and keys, and again to
    write it, so materialize inputs that are expensive to compute.
    """

    spark: SparkSession
    path: str
    schema: Schema
    layout: PartitionLayout

    def read(self) -> DataFrame:
        """Read the table, applying any interrupted rewrites. Empty before the first write."""
        if self._stored_partitions():
            df = self._read_folder(self.path)
        else:
            df = empty_frame(self.spark, self._stored_schema)
        for staging_dir, partitions in self._interrupted_rewrites():
            staged_df = self._read_folder(f"{staging_dir}/rows")
            df = df.filter(~self._lies_in(partitions)).unionByName(staged_df)
        return df

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        partition_expr = self.layout.partition_of(F.col(self.layout.source))
        partitions = self._partitions_of(
            df.select(partition_expr.alias(self.layout.column))
        )
        return self.read().filter(self._lies_in(partitions))

    def placed(self, df: DataFrame) -> DataFrame:
        """Select the ``schema`` columns and add the partition column."""
        partition_expr = self.layout.partition_of(F.col(self.layout.source))
        return df.select(*self.schema, partition_expr.alias(self.layout.column))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._prepare_for_writing()
        writer = build_parquet_writer(self._arranged(df)).mode("append")
        writer.partitionBy(self.layout.column).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Rerun if interrupted."""
        self._prepare_for_writing()
        self._overwrite_partitions(self._arranged(df))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Rerun if interrupted."""
        is_first_write = not self._stored_partitions()
        self.replace_partitions(df)
        if not is_first_write:
            stale_df = self.read().filter(
                ~self._lies_in(self._partitions_of(self.placed(df)))
            )
            map_concurrently(
                self.spark, self._write_empty_partition, self._partitions_of(stale_df)
            )

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose key is not yet in their partition, without rewriting any files."""
        if partitions := self._partitions_of(self.placed(df)):
            existing_df = self.read().filter(self._lies_in(partitions))
            self.append(anti_join(df, existing_df, keys))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], may_move: bool = False
    ) -> None:
        """Replace existing rows that match on ``keys`` and insert the rest.

        Set ``may_move`` if an update can move a key to another partition. This scans the key
        columns of the whole table; otherwise only the partitions of ``df`` are read.
        """

        def apply_upsert(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, list(keys), "left_anti").unionByName(new_df)

        def get_matched_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(new_df, list(keys), "left_semi")

        self.merge(df, apply_upsert, get_matched_rows if may_move else None)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the existing rows that match ``condition`` with ``df``."""
        is_retained = ~F.coalesce(condition, F.lit(False))
        self.merge(
            df,
            combine=lambda existing_df, new_df: existing_df.filter(
                is_retained
            ).unionByName(new_df),
            leaving=lambda existing_df, _new_df: existing_df.filter(condition),
        )

    def merge(
        self,
        df: DataFrame,
        combine: MergeFunction,
        leaving: MergeFunction | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``df`` with ``combine(existing_df, new_df)``.

        ``leaving(existing_df, new_df)`` selects existing rows whose partitions are also rewritten.
        """
        existing_df, new_df = self.read(), self.placed(df)
        if not self._stored_partitions():
            self.replace_partitions(combine(existing_df, new_df))
            return
        affected_df = new_df.select(self.layout.column)
        if leaving:
            affected_df = affected_df.union(
                leaving(existing_df, new_df).select(self.layout.column)
            )
        if partitions := self._partitions_of(affected_df):
            self.rewrite(
                partitions,
                combine(existing_df.filter(self._lies_in(partitions)), new_df),
            )

    def compact(self, small_file_bytes: int = 8 << 20) -> list[str]:
        """Compact partitions with multiple files of small average size and return their values."""
        self._prepare_for_writing()
        if not self._stored_partitions():
            return []
        existing_df = self.read()
        fragmented_partitions = self._partitions_of(
            existing_df.select(
                self.layout.column, "_metadata.file_name", "_metadata.file_size"
            )
            .distinct()
            .groupBy(self.layout.column)
            .agg(
                F.expr(
                    f"COUNT(*) > 1 AND AVG(file_size) < {small_file_bytes} AS is_fragmented"
                )
            )
            .filter("is_fragmented")
        )
        if fragmented_partitions:
            self.rewrite(
                fragmented_partitions,
                existing_df.filter(self._lies_in(fragmented_partitions)),
            )
        return sorted(fragmented_partitions)

    def rewrite(self, partitions: Sequence[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from this table.

        Partition overwrites are not atomic, and a rerun could not recover existing rows lost in
        a failed write. The new data is therefore staged and marked ready first. From then on,
        readers use the staged copy, and the next write finishes publishing it if needed.
        """
        self._prepare_for_writing()
        staging_dir = f"{self.path}/{_STAGING_DIR}/{uuid4().hex}"
        build_parquet_writer(self._arranged(df)).parquet(f"{staging_dir}/rows")
        files.write_text(
            self.spark, f"{staging_dir}/{_READY_MARKER}", json.dumps(list(partitions))
        )
        self._publish(staging_dir, partitions)
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        file_system.delete(hadoop_path, True)

    @property
    def _stored_schema(self) -> Schema:
        return {**self.schema, self.layout.column: "string"}

    def _read_folder(self, folder: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._stored_schema)).parquet(folder)

    def _lies_in(self, partitions: Sequence[str]) -> Column:
        return F.col(self.layout.column).isin(list(partitions))

    def _partitions_of(self, partitioned_df: DataFrame) -> list[str]:
        return [
            name
            for (name,) in partitioned_df.select(self.layout.column)
            .distinct()
            .collect()
        ]

    def _stored_partitions(self) -> list[str]:
        partition_dirs = [
            name for name in files.children(self.spark, self.path) if "=" in name
        ]
        if not all(
            name.startswith(f"{self.layout.column}=") for name in partition_dirs
        ):
            raise ValueError(f"{self.path} is not partitioned by {self.layout.column}")
        return partition_dirs

    def _sorted(self, partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(
            self.layout.column, *self.layout.sort_by
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition so that small partitions get one file and large ones are split across tasks.

        Sorted layouts use range partitioning so that lookups can skip most files. A hash of the
        whole row breaks ties, which distributes even a single hot key.
        """
        partitioned_df = self.placed(df)
        layout = self.layout
        if not layout.sort_by:
            return self._sorted(partitioned_df.hint("rebalance", layout.column))
        range_columns = [layout.column, *layout.sort_by, F.xxhash64(*self.schema)]
        return self._sorted(partitioned_df.repartitionByRange(*range_columns))

    def _overwrite_partitions(self, partitioned_df: DataFrame) -> None:
        writer = build_parquet_writer(partitioned_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(self.layout.column).parquet(self.path)

    def _publish(self, folder: str, partitions: Sequence[str]) -> None:
        staged_df = self._read_folder(f"{folder}/rows")
        self._overwrite_partitions(self._sorted(staged_df))
        empty_partitions = set(partitions).difference(self._partitions_of(staged_df))
        map_concurrently(self.spark, self._write_empty_partition, empty_partitions)
        files.rename(
            self.spark, f"{folder}/{_READY_MARKER}", f"{folder}/{_PUBLISHED_MARKER}"
        )

    def _write_empty_partition(self, partition: str) -> None:
        writer = empty_frame(self.spark, self.schema).write.mode("overwrite")
        writer.parquet(f"{self.path}/{self.layout.column}={partition}")

    def _interrupted_rewrites(self) -> Iterator[tuple[str, list[str]]]:
        for name in files.children(self.spark, f"{self.path}/{_STAGING_DIR}"):
            staging_dir = f"{self.path}/{_STAGING_DIR}/{name}"
            if files.exists(self.spark, f"{staging_dir}/{_READY_MARKER}"):
                yield staging_dir, json.loads(
                    files.read_text(self.spark, f"{staging_dir}/{_READY_MARKER}")
                )

    def _prepare_for_writing(self) -> None:
        """Validate the partition layout and publish any interrupted rewrites marked ready."""
        self._stored_partitions()
        for staging_dir, partitions in self._interrupted_rewrites():
            self._publish(staging_dir, partitions)
