"""Skew-tolerant joins: lookups, group aggregates and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SALT_BUCKETS = 1000
_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, tolerating skewed join keys in ``rows``.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size is under the session
    threshold, and otherwise splits skewed partitions. It can do neither if the join shares its
    shuffle with an upstream or downstream aggregation on the same key. Joining on computed copies
    of the keys prevents the planner from reusing that shuffle.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    predicates = [
        f"GREATEST({a}, {a}) = GREATEST({b}, {b})" for a, b in aliases.items()
    ]
    condition = F.expr(
        " AND ".join(predicates + [f"{name} IS NOT NULL" for name in key_cols])
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    bucket_size: int = 1000,
    max_keys: int = 1000,
) -> DataFrame:
    """Run an inner ``lookup_join`` with salting, for when the lookup may also be skewed.

    Duplicate rows compress so well that AQE, which detects skew by byte size, misses them. Lookup
    rows with hot keys are therefore distributed across salt buckets, and the matching ``rows`` are
    replicated to every bucket. At most ``max_keys`` keys are salted, which bounds the broadcast;
    any key beyond that limit holds under 1 / ``max_keys`` of the lookup and uses a single bucket.
    """
    hot_keys = F.broadcast(
        lookup.groupBy(key)
        .count()
        .filter(f"count > {bucket_size}")
        .orderBy(F.desc("count"), key)
        .limit(max_keys)
        .selectExpr(
            key,
            f"INT(LEAST(CEIL(count / {bucket_size}), {_MAX_SALT_BUCKETS})) AS _lanes",
        )
    )
    # Sort so that salt assignment is deterministic across task retries.
    ordered = lookup.sortWithinPartitions(*lookup.columns)
    salted = ordered.withColumn("_salt", F.monotonically_increasing_id()).join(
        hot_keys, key, "left"
    )
    left_df = rows.join(hot_keys, key, "left")
    return lookup_join(
        left_df.selectExpr(
            *rows.columns, "EXPLODE(SEQUENCE(1, COALESCE(_lanes, 1))) AS _lane"
        ),
        salted.selectExpr(
            *lookup.columns, "1 + PMOD(_salt, COALESCE(_lanes, 1)) AS _lane"
        ),
        [key, "_lane"],
    ).drop("_lane")


def _with_bloom_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_may_match``, which is false only if the row's key is absent from ``other``.

    The keys of ``other`` form a Bloom filter: a table of 64-bit words in which each key sets three
    bits of one word. The word count bounds the broadcast size; more keys only increase the false
    positive rate.
    """
    key_hash = f"XXHASH64({', '.join(keys)})"
    word_index = F.expr(f"{key_hash} & {_FILTER_WORDS - 1}")
    bit_positions = [
        f"INT(SHIFTRIGHT({key_hash}, {shift}) & 63)" for shift in (32, 38, 44)
    ]
    mask = F.expr(
        " | ".join(f"SHIFTLEFT(1L, {position})" for position in bit_positions)
    )
    types = dict(rows.dtypes)
    other_keys = other.selectExpr(
        *[f"TRY_CAST({name} AS {types[name]}) AS {name}" for name in keys]
    )
    bloom_filter = other_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.select(*rows.columns, may_match.alias("_may_match"))


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``other``, plus some false positives, without shuffling ``rows``.

    Use this to reduce a large table before an exact join. Building the filter scans ``other``,
    so materialise it first.
    """
    return _with_bloom_match(rows, other, keys).filter("_may_match").drop("_may_match")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an exact semi-join of materialised tables, shuffling only candidate matches."""
    candidates = bloom_prefilter(rows, other, keys)
    return candidates.join(
        bloom_prefilter(other.select(*keys), candidates, keys), list(keys), "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an exact anti-join of materialised tables, shuffling only candidate matches."""
    candidate_keys = bloom_prefilter(other.select(*keys), rows, keys)
    probed = _with_bloom_match(rows, candidate_keys, keys)
    unmatched = probed.filter("_may_match").join(
        candidate_keys, list(keys), "left_anti"
    )
    return probed.filter("NOT _may_match").unionByName(unmatched).drop("_may_match")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without a window, which would put a group in one task."""
    return lookup_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def asof_join(
    rows: DataFrame, day: str, series: DataFrame, series_day: str, max_age_days: int
) -> DataFrame:
    """Left-join the latest ``series`` row dated 0 to ``max_age_days`` days before ``day``.

    Each series row is exploded over the dates it is valid for, which turns the match into an
    equi-join. The resulting lookup has at most one row per calendar day, so it is broadcast and
    ``rows`` are neither shuffled nor sorted.
    """
    valid_dates = F.sequence(series_day, F.date_add(series_day, max_age_days))
    daily_lookup = (
        series.withColumn(day, F.explode(valid_dates))
        .groupBy(day)
        .agg(*[F.max_by(name, series_day).alias(name) for name in series.columns])
    )
    return rows.join(F.broadcast(daily_lookup), day, "left")
