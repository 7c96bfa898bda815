"""Size-balanced sharding using range splitters chosen from size-weighted samples.

A record's sort key is the hash of its group followed by a record-specific suffix, so shards are
well shuffled while each group stays contiguous. The key space starts as a single range.
Any range too large to place a shard boundary accurately is split at the quantiles of a
size-weighted sample of its keys, and the exact sizes of the new ranges are computed. Finally,
each shard boundary snaps to the range edge nearest to its target offset.

Only samples and range statistics are collected to the driver: a fixed number per shard and split.
"""

from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.execution import workspace
from orderloom.operators.ordered import with_running_total

_SUBRANGES = 32
_SAMPLES_PER_SUBRANGE = 4
_PART_DIGITS = 16
_HIGH_SENTINEL = "~"


@dataclass(frozen=True)
class _KeyRanges:
    """Consecutive key ranges, where range i + 1 starts at ``splitters[i]``.

    ``bytes_before`` and ``rows_before`` are prefix sums that end with the overall totals.
    ``equal_parts`` is the number of leading key components shared by all records in a range.
    """

    splitters: list[str]
    bytes_before: np.ndarray
    rows_before: np.ndarray
    equal_parts: np.ndarray

    def nearest_edges(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the range that starts nearest to each byte offset."""
        midpoints = (self.bytes_before[:-1] + self.bytes_before[1:]) / 2
        return np.searchsorted(midpoints, offsets)


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    record_id: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each row as a ``record`` struct with its ``shard`` and consecutive ``slot`` index.

    A shard's total ``size`` differs from the target (an equal share) by at most ``tolerance``
    times the target, or by the largest record if that is greater. Rows with the same ``group_key``
    share a shard unless that bound requires splitting them; ``record_id`` then decides their order.

    Sizes that are null or below 1 count as 1, and null keys form one group. Duplicate rows get
    separate slots. With fewer rows than shards, or a record larger than the target, some shards
    stay empty. Input columns may have any name, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # The generated row ID is only a tiebreaker; staging materializes it so it stays stable.
    key_parts = [
        F.xxhash64(group_key),
        F.xxhash64(record_id),
        F.monotonically_increasing_id(),
    ]
    sort_key = F.concat(*[F.lpad(F.hex(part), _PART_DIGITS, "0") for part in key_parts])
    weight = F.greatest(size.cast("bigint"), F.lit(1))
    with workspace(records.sparkSession, "shards") as scratch:
        keyed_df = scratch.stage(
            records.select(
                sort_key.alias("key"),
                weight.alias("size"),
                F.struct("*").alias("record"),
            )
        )
        ranges, boundaries = _choose_boundaries(
            keyed_df.drop("record"), num_shards, tolerance
        )
        ranked_df = with_running_total(keyed_df, ["key"], "size")
    start_keys = ["", *ranges.splitters, _HIGH_SENTINEL]
    sharded_df = ranked_df.withColumn(
        "shard", _range_index([start_keys[i] for i in boundaries])
    )
    rows_before = F.get(
        F.lit([0, *ranges.rows_before[boundaries].tolist()]), F.col("shard")
    )
    return sharded_df.select(
        "record", "shard", (F.col("rank") - 1 - rows_before).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write records as Parquet to new ``shard=N`` partition directories, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _choose_boundaries(
    keyed_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[_KeyRanges, list]:
    """Return the refined key ranges and the first range index of each shard after shard 0."""
    n_bytes, n_rows, max_size = (
        keyed_df.agg(F.sum("size"), F.count("*"), F.max("size")).fillna(0).first()
    )
    targets = np.arange(1, num_shards) * (n_bytes / num_shards)
    max_error = max(tolerance * n_bytes / num_shards, max_size) / 2
    ranges = _KeyRanges(
        [], np.array([0, n_bytes]), np.array([0, n_rows]), np.array([0])
    )
    seed = 0
    while True:
        edges = ranges.nearest_edges(targets)
        missed_targets = targets[
            np.abs(ranges.bytes_before[edges] - targets) > max_error
        ]
        if not len(missed_targets):
            return ranges, edges.tolist()
        oversized = np.searchsorted(ranges.bytes_before, missed_targets) - 1
        split_counts = _SUBRANGES * np.bincount(
            oversized, minlength=len(ranges.splitters) + 1
        )
        new_splitters = _sample_splitters(keyed_df, ranges, split_counts, seed)
        ranges = _compute_range_stats(
            keyed_df, sorted({*ranges.splitters, *new_splitters})
        )
        seed += 1


def _range_index(splitters: list[str]) -> Column:
    """Return each row's range index: the number of splitters less than or equal to its key."""
    sorted_splitters = np.array(splitters, dtype=str)

    @F.arrow_udf("int")
    def find_range(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            sorted_splitters, np.array(keys.to_pylist(), dtype=str), side="right"
        )
        return pa.array(indices, pa.int32())

    return find_range("key")


def _sample_splitters(
    keyed_df: DataFrame, ranges: _KeyRanges, split_counts: np.ndarray, seed: int
) -> set[str]:
    """Sample keys that split range i into about ``split_counts[i]`` subranges of equal byte size.

    Keys are truncated after the first component that varies within their range, and each selected
    prefix gets its own range. A group is therefore split only once it alone fills an oversized range.
    """
    oversized = np.flatnonzero(split_counts)
    sample_sizes = _SAMPLES_PER_SUBRANGE * split_counts[oversized]
    sampling_plan = {
        "range": oversized,
        "digits": _PART_DIGITS * (ranges.equal_parts[oversized] + 1),
        "chance_per_byte": sample_sizes / np.diff(ranges.bytes_before)[oversized],
    }
    # Small enough to broadcast: there is at most one oversized range per shard.
    sampling_plan = F.broadcast(
        keyed_df.sparkSession.createDataFrame(pa.table(sampling_plan))
    )
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "prefix"), F.lit(1 << 53)) / float(
        1 << 53
    )
    sample_pdf = (
        keyed_df.withColumn("range", _range_index(ranges.splitters))
        .join(sampling_plan, "range")
        .groupBy("range", F.left("key", "digits").alias("prefix"))
        .agg((F.sum("size") * F.first("chance_per_byte")).alias("chance"))
        .where(uniform_hash < F.col("chance"))
        .toPandas()
    )
    splitters = set()
    for range_idx, range_pdf in sample_pdf.sort_values("prefix").groupby("range"):
        cum_weights = np.maximum(range_pdf["chance"].to_numpy(), 1).cumsum()
        quantiles = (
            (np.arange(split_counts[range_idx]) + 0.5)
            * cum_weights[-1]
            / split_counts[range_idx]
        )
        for prefix in range_pdf["prefix"].iloc[np.searchsorted(cum_weights, quantiles)]:
            splitters.update([prefix, prefix + _HIGH_SENTINEL])
    return splitters


def _compute_range_stats(keyed_df: DataFrame, splitters: list[str]) -> _KeyRanges:
    stats_df = keyed_df.groupBy(_range_index(splitters).alias("range")).agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")
    )
    stats = np.zeros((len(splitters) + 2, 3), np.int64)
    for range_idx, n_bytes, n_rows, min_key, max_key in stats_df.collect():
        stats[range_idx + 1] = (
            n_bytes,
            n_rows,
            len(commonprefix([min_key, max_key])) // _PART_DIGITS,
        )
    return _KeyRanges(
        splitters, stats[:, 0].cumsum(), stats[:, 1].cumsum(), stats[1:, 2]
    )
