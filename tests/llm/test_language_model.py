"""Tests for the log-bilinear model's gradients, normalisation and training results."""

import math
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries
from orderloom.llm.language_model import Lexicon, ModelSettings, train_language_model
from orderloom.llm.log_bilinear import LogBilinear
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, split_words

UNIGRAM_SCORES_SQL_PATH = Path(queries.__file__).parent / "sql" / "unigram_scores.sql"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    model = LogBilinear(
        *(rng.normal(size=shape) for shape in [(6, 3), (6, 3), (5, 3), 5])
    )
    unit_ids = rng.integers(5, size=8)
    noise_ids = rng.integers(5, size=(2, 3))
    contexts = model.contexts(unit_ids, np.arange(8))
    log_noise = np.log(np.full(5, 3 / 5))

    def compute_objective() -> float:
        predicted = model.inputs[contexts].reshape(8, -1) @ model.positions
        logits = predicted @ model.outputs.T + model.biases - log_noise
        noise_logits = np.take_along_axis(logits, noise_ids.repeat(4, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[range(8), unit_ids]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    gradients = model.contrastive_gradients(contexts, unit_ids, noise_ids, log_noise)
    baseline = compute_objective()
    for param, gradient in zip(model.parts, gradients):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert (compute_objective() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )
            param[index] -= 1e-6


@pytest.mark.parametrize("scale", [1, 300], ids=["mild", "beyond the range of floats"])
def test_log_probabilities_match_log_softmax(scale):
    rng = np.random.default_rng(5)
    model = LogBilinear.untrained(np.full(9, 1 / 9), 2, 4)
    model = model.with_values(rng.normal(size=model.flat().shape))
    model.outputs *= scale
    unit_ids = rng.integers(9, size=600)
    contexts = model.contexts(unit_ids, np.arange(600))
    predicted = model.inputs[contexts].reshape(600, -1).astype(float) @ model.positions
    logits = predicted @ model.outputs.T + model.biases
    expected = logits[range(600), unit_ids] - np.logaddexp.reduce(logits, axis=1)
    assert model.log_probabilities(contexts, unit_ids) == pytest.approx(
        expected, abs=1e-4 * scale
    )


def test_scores_sum_normalized_log_probabilities_and_depend_on_word_order(spark):
    sentences = ["Red fox runs", "blue bird sings", "red fox sleeps deeply"]
    settings = ModelSettings(own_units=3, ending_groups=4, lexicon_size=5)
    model = train_language_model(
        documents(spark, enumerate(sentences * 4000)), settings
    )
    counts = {
        bytes(token): n for token, n in model.counts.select("token", "count").collect()
    }
    lexicon = Lexicon(**model.lexicon.value)
    assert len(lexicon.tokens) < len(counts) == 9

    def compute_next_token_probs(
        prefix: list[bytes],
    ) -> tuple[dict[bytes, float], float]:
        """Return each known token's probability after ``prefix`` and the out-of-vocabulary mass."""
        token_to_unit = dict(zip(counts, lexicon.look_up(pa.array(counts))[0]))
        unit_ids = np.array([*map(token_to_unit.get, prefix), 0])
        context = model.network.contexts(unit_ids, np.arange(len(unit_ids)))[[-1] * 7]
        probs = np.exp(model.network.log_probabilities(context, np.arange(7)))
        probs /= lexicon.unit_masses
        return {t: (n + 1) * probs[token_to_unit[t]] for t, n in counts.items()}, probs[
            :4
        ].sum()

    tokens = [b"blue", b"bird", b"sings", b""]
    expected = 0.0
    for position, token in enumerate(tokens):
        token_probs, oov_prob = compute_next_token_probs(tokens[:position])
        assert sum(token_probs.values()) + oov_prob == pytest.approx(1, abs=1e-5)
        expected += math.log10(token_probs[token])
    scores_df = model.score(
        documents(spark, [(0, "BLUE bird sings"), (1, "sings bird blue")])
    )
    (_, forward_score), (_, reversed_score) = collect_sorted_rows(
        scores_df.select("doc_id", "score")
    )
    assert forward_score == pytest.approx(expected, abs=1e-5)
    assert forward_score > reversed_score + 1


@pytest.mark.parametrize(
    "training", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "nothing"]
)
def test_edge_case_rows_have_finite_scores(spark, training):
    model = train_language_model(documents(spark, training))
    scores_df = model.score(documents(spark, EDGE_CASE_DOCUMENTS))
    token_counts = [
        (doc_id, len(split_words(text)) + 1) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        scores_df.selectExpr(
            "doc_id", "n_tokens", "n_known", "score BETWEEN -1e9 AND -0.1"
        ),
        [
            (doc_id, count, count if training else 0, True)
            for doc_id, count in token_counts
        ],
    )
    assert model.score(documents(spark, [])).count() == 0


def test_query_reproduces_unigram_baseline_and_outperforms_it_on_held_out_docs(
    spark, tiny_dir
):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet")
    is_held_out = [
        crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register("documents", docs.append_column("held_out", [is_held_out]))
        expected = connection.sql(UNIGRAM_SCORES_SQL_PATH.read_text()).to_arrow_table()
    scores_df = queries.language_model_scores(spark, tiny_dir)
    assert_same_rows(scores_df.select(*expected.column_names), expected)
    gain = (
        scores_df.filter("held_out")
        .selectExpr("SUM(score - base_score) / SUM(n_tokens)")
        .first()[0]
    )
    assert gain > 0.1
