"""Idempotent streaming sinks that tolerate micro-batch replays."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.frames import empty_frame
from orderloom.schemas import Schema, to_ddl
from orderloom.sources import files
from orderloom.sources.partitioned import PartitionLayout, PartitionedTable
from orderloom.streaming.runs import run_available_now, for_each_batch

# Tables that grow with order volume are hash-bucketed, so a batch reads only its orders' buckets.
# The bucket count is fixed at table creation; aim for a few hundred megabytes per bucket.
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch. A replay rewrites its partition identically."""

    spark: SparkSession
    path: str
    schema: Schema

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting its partition."""
        batch_df.select(*self.schema).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches written so far."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .select(*self.schema)
        )


def append_stream(
    stream_df: DataFrame, path: str, checkpoint: str, output_mode: str
) -> BatchLog:
    """Process all available data and append the stream's output to a batch log."""
    batch_log = BatchLog(stream_df.sparkSession, path, dict(stream_df.dtypes))
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_log.write)
    run_available_now(stream_df.sparkSession, writer, checkpoint)
    return batch_log


def upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    path: str,
    layout: PartitionLayout,
    checkpoint: str,
) -> PartitionedTable:
    """Process all available data and upsert the aggregates updated by each micro-batch."""
    table = PartitionedTable(
        aggregated_df.sparkSession, path, dict(aggregated_df.dtypes), layout
    )
    may_change_partition = layout.source not in keys
    for_each_batch(
        aggregated_df,
        checkpoint,
        lambda df, _: table.upsert(df, keys, may_change_partition),
    )
    return table
