"""Scratch storage for multi-step jobs and helpers that limit the memory use of Python tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.session import temporary_settings
from orderloom.sources.scratch import Scratch

LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ARROW_BATCH_ROWS = 2048


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield a scratch directory for a job's intermediate tables and remove it on exit.

    Once a step is staged to shared storage its shuffle files are never read again, so they are
    deleted immediately instead of accumulating until garbage collection. Arrow batches sent to
    Python are limited to a few megabytes.
    """
    with Scratch(spark, label) as scratch, temporary_settings(spark, LOW_RESOURCE_CONF):
        yield scratch


def choose_partition_count(spark: SparkSession, total: int, per_partition: int) -> int:
    """Return a partition count large enough to respect ``per_partition`` and use all cores."""
    return max(-(-total // per_partition), spark.sparkContext.defaultParallelism)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``max_bytes`` in their ``text`` column."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's rows, using Arrow for input and output."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ARROW_BATCH_ROWS):
                columns = batch.slice(start, _ARROW_BATCH_ROWS).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(iter_rows(batches))
        while chunk := list(islice(output_rows, _ARROW_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_partition, schema)
