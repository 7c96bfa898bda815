"""Tests for quality classifier accuracy on held-out labels and for site-level pooling."""

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.quality import (
    drop_low_quality,
    score_quality,
    train_classifier,
    parse_url_site,
)
from orderloom.llm.text_classifier import FaultModel, TextClassifier
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents

LABELS_SCHEMA = {"doc_id": "bigint", "junk": "boolean"}

# Stub classifier that scores by lowercase letter ratio: -4 for "good", 0 for "sO", 4 for "BAD".
LETTER_CASE_CLASSIFIER = TextClassifier(
    {"junk": frozenset()},
    {"junk": FaultModel([0, 0], [0.25, 0.75], [-4.0, -4.0], 4.0, 0.5)},
)


def test_detects_faults_and_keeps_clean_documents_in_holdout_set(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic"
    )
    classifier = train_classifier(docs_df, labels_df.where("doc_id % 4 != 0"))
    scored_df = score_quality(docs_df, classifier, *queries.document_site())
    holdout_pdf = scored_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert holdout_pdf[~holdout_pdf.junk & ~holdout_pdf.toxic].kept.mean() >= 0.95
    assert holdout_pdf[holdout_pdf.junk].kept.mean() <= 0.15
    assert ((holdout_pdf.p_toxic > 0.5) == holdout_pdf.toxic).mean() >= 0.93


def test_ambiguous_documents_follow_site_prior_weighted_by_site_size(spark):
    sites = {
        "good.test/a": ["good"] * 100,
        "good.test/b": ["good"] * 100,
        "good.test/new": [],
        "spam.test/a": ["BAD"] * 100 + ["good"] * 10,
        "spam.test/b": ["BAD"] * 100 + ["good"] * 10,
        "spam.test/new": [],
        "mixed.test/news": ["good"] * 40 + ["BAD"] * 10,
        "mixed.test/forum": ["good"] * 10 + ["BAD"] * 40,
        "sparse.test/a": ["BAD"],
        "unknown.test/a": [],
    }
    pages = [
        (text, f"https://www.{site}/page")
        for site in sites
        for text in [*sites[site], "sO"]
    ]
    docs_df = documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    scored_df = score_quality(
        docs_df, LETTER_CASE_CLASSIFIER, *parse_url_site(F.col("source"))
    ).select("doc_id", "p_junk")
    p_junk = dict(
        zip(
            sites,
            [
                p
                for doc_id, p in collect_sorted_rows(scored_df)
                if pages[doc_id][0] == "sO"
            ],
        )
    )
    assert p_junk["good.test/a"] < 0.05 and p_junk["good.test/new"] < 0.05
    assert p_junk["spam.test/a"] > 0.85 and p_junk["spam.test/new"] > 0.85
    assert p_junk["mixed.test/news"] < 0.4 < 0.6 < p_junk["mixed.test/forum"]
    assert p_junk["unknown.test/a"] == pytest.approx(256 / 531, abs=0.01)
    assert (
        p_junk["unknown.test/a"] < p_junk["sparse.test/a"] < p_junk["mixed.test/forum"]
    )


def test_site_prior_ignores_sampling_noise(spark):
    rows = [(n, "BAD" if n % 3 == 0 else "good", f"host {n % 10}") for n in range(400)]
    scored_df = score_quality(
        documents(spark, rows), LETTER_CASE_CLASSIFIER, F.col("source"), F.lit(None)
    )
    min_rate, max_rate = scored_df.agg(F.min("site_junk"), F.max("site_junk")).first()
    assert 0.33 < min_rate <= max_rate < min_rate + 0.001


@pytest.mark.parametrize(
    "labels",
    [[], [(4, False), (4, None), (None, True), (1, False), (99, True)]],
    ids=["none", "odd"],
)
def test_keeps_all_non_blank_documents_without_positive_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    classifier = train_classifier(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    filtered_df = drop_low_quality(
        docs_df, classifier, F.col("source"), F.col("source")
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == list(
        zip([None, -(2**63), 4, 4, 4])
    )


def test_preserves_extra_columns_for_rows_with_same_id_and_text(spark):
    rows = [
        (1, "good", "first"),
        (1, "good", "second"),
        (None, "good", None),
        (None, "BAD", None),
    ]
    filtered_df = drop_low_quality(
        documents(spark, rows), LETTER_CASE_CLASSIFIER, F.lit("host"), F.lit(None)
    )
    assert_same_rows(filtered_df.select("doc_id", "text", "source"), rows[:3])


def test_handles_empty_input(spark):
    assert (
        score_quality(
            documents(spark, []), LETTER_CASE_CLASSIFIER, F.col("source"), F.lit("")
        ).count()
        == 0
    )
