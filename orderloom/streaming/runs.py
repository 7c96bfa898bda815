"""Helpers for reading file streams and running them with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.schemas import Schema, to_ddl
from orderloom.session import temporary_settings
from orderloom.sources.scratch import Scratch, build_parquet_writer

# State grows with the number of orders, so store it on disk instead of on the executor heap.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_inbox(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the Parquet files in ``folder`` and its subdirectories as a stream."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Resume from ``checkpoint`` and block until all available data has been processed."""
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _STREAM_DEFAULTS.items()
    }
    with temporary_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available batch's new or updated rows and batch number.

    Each batch is staged and read back through the caller's session. This updates state only once,
    however often ``process_batch`` reads the rows, and lets its joins and writes use adaptive
    query execution, which is disabled in a stateful stream's own session.
    """
    spark = stream_df.sparkSession

    def stage_and_process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with Scratch(spark, "batch") as scratch:
            build_parquet_writer(batch_df).parquet(scratch.path("rows"))
            process_batch(
                spark.read.schema(batch_df.schema).parquet(scratch.path("rows")),
                batch_no,
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        stage_and_process_batch
    )
    run_available_now(spark, writer, checkpoint)
