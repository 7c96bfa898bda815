"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Sampling rates are chosen to be as close to 1 as possible in relative entropy, subject to each
source meeting its target word count and no document exceeding ``max_copies``. By convex duality,

    rate = min(max_copies, exp(tilt * size))

where ``tilt`` is the Lagrange multiplier of the source's constraint. The gradient of the dual is
each source's deviation from its target and the Hessian is diagonal, so a Newton step is a single
grouped aggregation. Everything is a DataFrame expression; not even the list of sources is
collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import document_key, replicate_documents, word_count
from orderloom.llm.execution import choose_partition_count, workspace
from orderloom.operators.joins import lookup_join, with_group_aggregates
from orderloom.operators.ordered import with_running_total
from orderloom.sources.scratch import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6
_UNITS_PER_COPY = 1 << 20
_SUMMARY_ROWS_PER_TASK = 1_000_000


def named_weights(weights: Mapping[str, float], otherwise: float = 0.0) -> Weighting:
    """Weight sources by name, defaulting to ``otherwise`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = F.create_map(
            *[F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        )
        weight = F.coalesce(F.try_element_at(lookup, "source"), F.lit(otherwise))
        return sources.withColumn("weight", weight)

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_total(
            sources, [F.asc_nulls_last("source")], "source_size"
        )
        weight = F.get(
            F.lit([float(w) for w in weights]), (F.col("rank") - 1) % len(weights)
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame, weighting: Weighting, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each row's ``size`` in words, ``rate``, integer ``copies`` and words ``taken``.

    The word budget is ``fraction`` of all words and is allocated to sources by weight. Each
    ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed to the other sources. Rounding is deterministic and leaves each source off its
    target by at most half the length of its longest document.

    Null is treated as a regular source. Texts without words and sources without a positive weight
    get no copies. Duplicate rows count separately, and a hash of the id breaks ties in size. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _build_mix_plan(docs, weighting, fraction, max_copies).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "origin.source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weighting: Weighting, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    return replicate_documents(
        docs,
        document_key("source"),
        _build_mix_plan(docs, weighting, fraction, max_copies),
    )


def _build_mix_plan(
    docs: DataFrame, weighting: Weighting, fraction: float, max_copies: int
) -> DataFrame:
    if fraction < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    with workspace(docs.sparkSession, "mix") as scratch:
        # Wrap the source in a struct to make the join key null-safe.
        sizes = scratch.stage(
            docs.select(
                document_key("source").alias("key"),
                F.struct("source").alias("origin"),
                word_count().alias("size"),
            )
        )
        n_partitions = choose_partition_count(
            docs.sparkSession, sizes.count(), _SUMMARY_ROWS_PER_TASK
        )

        def checkpoint(summary: DataFrame) -> DataFrame:
            return scratch.stage(summary.coalesce(n_partitions))

        histogram = checkpoint(
            sizes.groupBy("origin", "size").agg(F.sum("size").alias("words"))
        )
        sources = histogram.groupBy("origin").agg(
            F.sum("words").alias("source_size"),
            F.min(F.nullifzero("size")).alias("shortest"),
        )
        sources = checkpoint(
            weighting(sources.withColumn("source", F.col("origin.source")))
        )
        tilts = _solve_dual(
            histogram,
            _with_targets(sources, fraction, max_copies),
            max_copies,
            checkpoint,
        )
        rates = lookup_join(sizes, tilts, "origin").withColumn(
            "rate", _rate(max_copies)
        )
        rates = scratch.stage(
            rates.select(*sizes.columns, "source_size", "target", "rate")
        )
        return stage(_with_copies(rates))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The level (words per unit of weight) is raised until uncapped sources absorb all the excess.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, cap)),
            _exact_sum(F.when(~capped, weight)),
        ).first()
        next_level = (
            (fraction * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = next_level


def _rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when((F.col("size") > 0) & (F.col("target") > 0), capped_rate).otherwise(
        0.0
    )


def _solve_dual(
    histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback."""
    # At this tilt the shortest document has the mean rate, and all other rates are further from 1.
    tilt_bound = F.expr("IF(target > 0, LN(target / source_size) / shortest, 0)")
    saturated = F.col("target") >= F.col("source_size") * max_copies
    state = sources.select(
        "origin",
        "source_size",
        "target",
        F.when(saturated, 2 * tilt_bound).otherwise(0.0).alias("tilt"),
        F.least(2 * tilt_bound, F.lit(0.0)).alias("low"),
        F.greatest(2 * tilt_bound, F.lit(0.0)).alias("high"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        next_state = checkpoint(_newton_step(histogram, state, max_copies))
        state = next_state.drop("solved")
        if next_state.filter("NOT solved").isEmpty():
            return state
    raise RuntimeError(
        f"the mix did not reach its targets in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    rate = _rate(max_copies)
    sampled_words = rate * F.col("words")
    moments = (
        lookup_join(histogram, state, "origin")
        .groupBy(*state.columns)
        .agg(
            _exact_sum(sampled_words).alias("expected"),
            _exact_sum(F.when(rate < max_copies, sampled_words * F.col("size"))).alias(
                "curvature"
            ),
        )
    )
    tilt = F.col("tilt")
    target = F.col("target")
    expected = F.col("expected")
    converged = F.abs(expected - target) <= F.greatest(
        target * _RELATIVE_TOLERANCE, F.lit(0.01)
    )
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    # Solve the constraint in log space, where it is nearly linear in the tilt.
    step = F.try_divide(
        F.log(F.try_divide(target, expected)) * expected, F.col("curvature")
    )
    in_bracket = (low < tilt + step) & (tilt + step < high)
    new_tilt = (
        F.when(converged, tilt)
        .when(in_bracket, tilt + step)
        .otherwise((low + high) / 2)
    )
    updated = moments.withColumns(
        {"solved": converged, "tilt": new_tilt, "low": low, "high": high}
    )
    return updated.drop("expected", "curvature")


def _with_copies(rates: DataFrame) -> DataFrame:
    """Add integer ``copies`` by systematic sampling, rounding each source's running sum of rates.

    Documents are sorted by descending size, so each rounding error is offset by a document of
    nearly the same size.
    """
    scaled = rates.withColumn(
        "parts", F.round(F.col("rate") * _UNITS_PER_COPY).cast("bigint")
    )
    sort_keys = ["origin", F.desc("size"), F.xxhash64("key"), "key"]
    totals = with_running_total(scaled, sort_keys, "parts")
    prev_total = F.col("running_total") - F.col("parts")
    totals = with_group_aggregates(
        totals, ["origin"], F.min(prev_total).alias("earlier_sources")
    )

    def round_to_copies(total: Column) -> Column:
        shifted = total - F.col("earlier_sources") + _UNITS_PER_COPY // 2
        return F.call_function("div", shifted, F.lit(_UNITS_PER_COPY))

    copies = round_to_copies(F.col("running_total")) - round_to_copies(prev_total)
    return totals.select(*rates.columns, copies.alias("copies"))
