"""Tests for source mixing: target sizes, sampling rates and rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def test_sources_reach_their_targets_with_exponentially_tilted_rates(spark):
    rng = random.Random(5)
    rows_per_source = {
        "": 60,
        "B": 300,
        "a": 40,
        "é": 2,
        "Ａ": 25,
        "\N{PACKAGE}": 30,
        None: 45,
    }
    sources = Counter(rows_per_source).elements()
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), s) for n, s in enumerate(sources)
    ]
    sizes = {
        s: sum(len(row[1]) // 2 for row in rows if row[2] == s) for s in rows_per_source
    }
    targets = compute_redistributed_targets(sizes, dict(zip(sizes, [5, 2, 1] * 3)))
    assert targets["é"] == 3 * sizes["é"]

    plan_df = plan_mix(documents(spark, rows), cyclic_weights([5, 2, 1]))
    plan_pdf = plan_df.toPandas().fillna({"source": "null"})
    assert sorted(plan_pdf.doc_id) == list(range(len(rows)))
    assert (
        (plan_pdf.copies - plan_pdf.rate).abs() < 1
    ).all() and plan_pdf.copies.between(0, 3).all()
    for source, target in targets.items():
        source_pdf = plan_pdf[plan_pdf.source == ("null" if source is None else source)]
        assert np.allclose(
            source_pdf[["source_size", "target"]], [sizes[source], target], rtol=1e-12
        )
        assert (source_pdf.rate * source_pdf["size"]).sum() == pytest.approx(
            target, abs=0.02
        )
        assert (
            abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2 + 0.1
        )
        tilted_pdf = source_pdf[
            (source_pdf["size"] > 0) & source_pdf.rate.between(1e-100, 2.999)
        ]
        tilts = (np.log(tilted_pdf.rate) / tilted_pdf["size"]).to_numpy()
        assert np.allclose(tilts, tilts[:1])

    reordered_plan_df = plan_mix(
        documents(spark, rows[::-1]).repartition(5), cyclic_weights([5, 2, 1])
    )
    assert collect_sorted_rows(reordered_plan_df) == collect_sorted_rows(plan_df)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    mixed_df = mix_sources(docs_df, named_weights({"b": 2, "c": 0}, otherwise=1))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS[3:7] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_plan_mix_handles_empty_corpus(spark, rows):
    plan_df = plan_mix(documents(spark, rows), cyclic_weights([1]))
    assert collect_sorted_rows(plan_df.select("size", "target", "taken")) == [
        (0, 0.0, 0)
    ] * len(rows)
