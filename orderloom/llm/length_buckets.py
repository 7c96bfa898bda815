"""Length-bucketed training batches that minimise padding.

Each sequence is padded to the upper bound of its bucket. The bounds are chosen by dynamic
programming over the exact length histogram, and each bucket is split into batches of as many
sequences as fit a budget of padded tokens.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import with_copy_numbers
from orderloom.llm.execution import workspace
from orderloom.operators.ordered import with_running_total


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Return at most ``buckets`` upper bounds that minimise padding for ascending ``lengths``.

    ``costs[j]`` is the minimum total of padded tokens for the j shortest lengths. The optimal start
    of the last bucket is non-decreasing in j, so each additional bucket is solved by divide and
    conquer in O(n log n).
    """
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    costs = prefix_sums * np.concatenate([[0], lengths])
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_costs = np.zeros_like(costs)
        starts = np.zeros(len(costs), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                end = (first + last) // 2
                splits = slice(low, min(high, end - 1) + 1)
                totals = (
                    costs[splits]
                    + (prefix_sums[end] - prefix_sums[splits]) * lengths[end - 1]
                )
                best = low + int(totals.argmin())
                next_costs[end], starts[end] = totals[best - low], best
                stack += [(first, end - 1, low, best), (end + 1, last, best, high)]
        costs = next_costs
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def batch_by_length(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = 4096,
    batch_tokens: int = 65_536,
    buckets: int = 16,
) -> DataFrame:
    """Return one row per sequence with ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    A sequence covers ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``. Documents
    longer than ``max_length`` are split into several sequences without dropping tokens. Batch ids
    are consecutive from 0, and only the last batch of each bucket may be partially filled.
    Sequences are shuffled deterministically by hash.

    Documents with null, zero or negative length produce no sequences. Null and duplicate ids are
    batched normally, and copies of a document are shuffled independently. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "need at least one bucket, and 1 <= max_length <= batch_tokens"
        )
    with workspace(docs.sparkSession, "batches") as scratch:
        sizes = docs.select("doc_id", n_tokens.cast("bigint").alias("size"))
        sizes = scratch.stage(
            sizes.groupBy("doc_id", "size").agg(F.count("*").alias("copies"))
        )
        sequences = _split_into_sequences(sizes.filter("size > 0"), max_length)
        # The histogram has at most max_length rows, so it is safe to collect.
        histogram = sorted(sequences.groupBy("n_tokens").count().collect())
        lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        bounds = optimal_bounds(lengths, counts, buckets) or [max_length]
        bucket = F.size(
            F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
        )
        key_columns = sequences.columns
        sort_keys = ["bucket", F.xxhash64(*key_columns), *key_columns]
        ranked = with_running_total(
            sequences.withColumn("bucket", bucket), sort_keys, "n_tokens"
        )

    bucket_sizes = np.bincount(
        np.searchsorted(bounds, lengths), counts, len(bounds)
    ).astype(np.int64)
    batch_sizes = batch_tokens // np.array(bounds)
    n_batches = -(-bucket_sizes // batch_sizes)
    index_in_bucket = (
        F.col("rank") - 1 - _lookup_by_bucket(bucket_sizes.cumsum() - bucket_sizes)
    )
    batch_in_bucket = F.call_function(
        "div", index_in_bucket, _lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        *key_columns,
        "bucket",
        _lookup_by_bucket(np.array(bounds)).alias("padded_length"),
        (_lookup_by_bucket(n_batches.cumsum() - n_batches) + batch_in_bucket).alias(
            "batch_id"
        ),
        (index_in_bucket % _lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def _split_into_sequences(sizes: DataFrame, max_length: int) -> DataFrame:
    return (
        sizes.withColumn(
            "token_start", F.expr(f"EXPLODE(SEQUENCE(0, size - 1, {max_length}))")
        )
        .transform(with_copy_numbers)
        .selectExpr(
            "doc_id",
            "copy",
            "token_start",
            f"LEAST(size - token_start, {max_length}) AS n_tokens",
        )
    )


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.get(F.lit(values.tolist()), F.col("bucket"))
