"""Replay a table as a stream to backfill an incremental job's state."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources import files
from orderloom.sources.scratch import build_parquet_writer
from orderloom.streaming.runs import read_inbox

Result = TypeVar("Result")

DEFAULT_BATCHES = 3


class StreamReplay:
    """Replays a DataFrame as similarly sized batches, ascending by the ``order`` columns."""

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        folder: str,
        batches: int = DEFAULT_BATCHES,
    ):
        self._spark = df.sparkSession
        self._schema = dict(df.dtypes)
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        self.batches = batches
        batched_df = df.withColumn("batch", _batch_number(df, order, batches))
        build_parquet_writer(batched_df).partitionBy("batch").parquet(self._waiting)
        files.make_folder(self._spark, self._inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the landing directory."""
        return read_inbox(self._spark, self._inbox, self._schema)

    def deliver(self, batch_no: int) -> None:
        """Move batch ``batch_no`` (zero-based) into the landing directory."""
        pending_dir = f"{self._waiting}/batch={batch_no}"
        if files.exists(self._spark, pending_dir):
            files.rename(self._spark, pending_dir, f"{self._inbox}/{batch_no}")


def _batch_number(df: DataFrame, order: Sequence[str], batches: int) -> Column:
    """Count the quantile boundaries that each row exceeds. Later ``order`` columns break ties."""
    probabilities = F.lit([i / batches for i in range(1, batches)]).cast(
        "array<double>"
    )
    dtypes = dict(df.dtypes)
    sort_keys = [
        F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c) for c in order
    ]
    quantiles = df.select(
        *[F.percentile_approx(key, probabilities, 100) for key in sort_keys]
    ).first()
    boundaries = zip(*[values or [] for values in quantiles])
    exceeds_boundary = [
        F.array(*sort_keys) > F.lit(list(boundary)).cast("array<long>")
        for boundary in boundaries
    ]
    return sum((condition.cast("int") for condition in exceeds_boundary), F.lit(0))


def run_replays(
    replays: Sequence[StreamReplay], run_job: Callable[..., Result]
) -> Result:
    """Replay the batches in order, calling ``run_job`` with the streams after each one.

    Returns the result of the last call.
    """
    streams = [replay.stream() for replay in replays]
    for batch_no in range(max(replay.batches for replay in replays)):
        for replay in replays:
            replay.deliver(batch_no)
        result = run_job(*streams)
    return result
