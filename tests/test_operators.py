"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.operators.components import with_connected_components
from orderloom.operators.joins import asof_join, lookup_join, salted_join
from orderloom.operators.least_squares import fit_per_group
from orderloom.operators.ordered import aggregate_with_quantiles, with_running_total
from orderloom.operators.sketches import distinct_sketch, find_frequent_values
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    make_df,
    collect_sorted_rows,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(
        spark, {"k": "string", "n": "int"}, zip(["a", "a", "", None, "x"], range(5))
    )
    lookup_df = make_df(
        spark, {"k": "string", "v": "int"}, [("a", 7), ("a", 7), ("", 8), (None, 9)]
    )
    assert_same_rows(lookup_join(df, lookup_df, "k", how), df.join(lookup_df, "k", how))


@pytest.mark.parametrize(("lane_rows", "max_keys"), [(1, 10), (3, 1), (1000, 10)])
def test_salted_join_matches_standard_join(spark, lane_rows, max_keys):
    df = make_df(
        spark, {"k": "string", "n": "int"}, zip(["a", "a", "b", None, "x"], range(5))
    )
    duplicate_rows = (
        [("a", 7)] * 7 + [("a", None)] * 3 + [("b", 8)] * 6 + [(None, 9)] * 5
    )
    lookup_df = make_df(spark, {"k": "string", "v": "int"}, duplicate_rows)
    assert_same_rows(
        salted_join(df, lookup_df, "k", lane_rows, max_keys), df.join(lookup_df, "k")
    )


def test_asof_join_returns_latest_value_within_max_age(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(130)]
    series = {days[3]: 1.0, days[4]: 2.0, days[120]: 3.0}

    def get_latest_record(day: date) -> tuple:
        candidates = [
            (dt, value) for dt, value in series.items() if 0 <= (day - dt).days <= 90
        ]
        return max(candidates, default=(None, None))

    result = asof_join(
        make_df(spark, {"day": "date"}, zip([*days, None])),
        "day",
        make_df(spark, {"at": "date", "value": "double"}, series.items()),
        "at",
        max_age_days=90,
    )
    assert_same_rows(
        result, [(None, None, None), *[(day, *get_latest_record(day)) for day in days]]
    )


def test_running_totals_accumulate_across_partitions(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    rng = random.Random(3)
    rows = [(name, rng.randrange(-5, 20)) for name in range(700)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = list(accumulate(value for _, value in sorted_rows))
    result = with_running_total(
        make_df(spark, {"name": "int", "value": "int"}, rows),
        [F.desc("value"), "name"],
        "value",
    )
    assert_same_rows(
        result, [(*row, n + 1, sums[n], sums[-1]) for n, row in enumerate(sorted_rows)]
    )


def test_quantiles_are_exact_for_groups_that_span_partitions(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    rng = random.Random(4)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(2_000)],
        "tied": [7.0] * 900 + [rng.uniform(0, 20) for _ in range(301)],
        "single": [-3.0],
        None: [1.0, 4.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, {"key": "string", "value": "double"}, pairs).repartition(5)
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    result = aggregate_with_quantiles(df, ["key"], "value", quantiles, F.count("*"))
    probabilities = list(quantiles.values())
    expected = [
        (key, len(v), *np.quantile(v, probabilities).tolist())
        for key, v in groups.items()
    ]
    assert_same_rows(result, expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(200, 260)] * 2
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(55)]
    edges_df = make_df(spark, {"x": "bigint", "y": "bigint"}, edges)
    components_df = with_connected_components(spark.range(420), "id", edges_df)
    result = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("id")))
        .drop("component")
    )
    assert_same_rows(
        result,
        [(sorted(nodes),) for nodes in find_connected_components(range(420), edges)],
    )


def test_least_squares_matches_numpy_and_returns_null_for_singular_groups(spark):
    rng = np.random.default_rng(6)
    x = rng.normal([2500, 22, 3], [200, 4, 5], (200, 3))
    y = x @ [0.1, -2, 0.5] + rng.normal(40, 10, 200)
    designs = {
        None: x,
        "constant": np.column_stack([x[:, :2], np.full(200, 0.1)]),
        "collinear": np.column_stack([x[:, :2], x[:, 0] / 3 - x[:, 1]]),
        "too few": x[:3],
    }
    rows = [
        (key, *row, label)
        for key, design in designs.items()
        for row, label in zip(design, y)
    ]
    df = make_df(
        spark, {"key": "string", **dict.fromkeys("abcy", "double")}, rows
    ).repartition(7)
    result = fit_per_group(df, ["key"], "y", {"per_a": "a", "per_b": "b", "per_c": "c"})
    coefficients, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y)
    singular_rows = [
        (key, len(design), *[None] * 5) for key, design in designs.items() if key
    ]
    assert_same_rows(
        result,
        [(None, 200, *coefficients.tolist(), (rss / 200) ** 0.5), *singular_rows],
    )


def test_distinct_sketch_counts_empty_strings_and_ignores_nulls(spark):
    df = make_df(
        spark,
        {"key": "int", "value": "string"},
        [(1, ""), (1, "a"), (1, "a"), (2, None)],
    )
    counts_df = df.groupBy("key").agg(F.hll_sketch_estimate(distinct_sketch("value")))
    assert collect_sorted_rows(counts_df) == [(1, 2), (2, 0)]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values = [""] * 250 + ["hot"] * 16_000 + ["just below"] * 124 + [None] * 9_000
    values += [f"rare {n}" for n in range(50_000 - 250 - 16_000 - 124)]
    df = make_df(
        spark, {"value": "string", "blank": "string"}, zip(values)
    ).repartition(6)
    result = collect_sorted_rows(find_frequent_values(df, ["value", "blank"], 0.005))
    assert [row[:2] for row in result] == [("value", ""), ("value", "hot")]
    for _, value, estimate, total in result:
        assert (
            total == 50_000
            and abs(estimate - Counter(values)[value]) <= 50_000 * 0.005 / 4
        )
