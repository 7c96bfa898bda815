"""Tests that models produce the same results after a save/load round trip."""

import numpy as np
import pytest

from orderloom.llm.language_model import (
    LanguageModel,
    ModelSettings,
    train_language_model,
)
from orderloom.llm.permutation_index import IndexSettings, PermutationIndex
from orderloom.llm.text_classifier import FaultModel, TextClassifier, extract_features
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_embeddings, make_random_text


def test_language_model_round_trips(spark, tmp_path):
    docs_df = documents(spark, [(n, make_random_text(n, 100)) for n in range(30)])
    settings = ModelSettings(own_units=8, ending_groups=4, lexicon_size=50)
    model = train_language_model(docs_df, settings)
    model.save(str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert_same_rows(loaded.score(docs_df), collect_sorted_rows(model.score(docs_df)))


def test_permutation_index_round_trips(spark, tmp_path):
    vectors_df = make_embeddings(
        spark, enumerate(np.random.default_rng(1).normal(size=(300, 8)).tolist())
    )
    index = PermutationIndex.build(
        vectors_df, IndexSettings(pivots=16, prefix=4, candidates=6)
    )
    index.save(str(tmp_path))
    loaded = PermutationIndex.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.search(vectors_df, 5)) == collect_sorted_rows(
        index.search(vectors_df, 5)
    )


def test_classifier_round_trips_and_rejects_overwrite(spark, tmp_path):
    markers = frozenset([b"anbe\xc3", b"an"])
    texts = [
        (make_random_text(n, 50).upper() if n % 2 else make_random_text(n, 50)).encode()
        for n in range(20)
    ]
    features = np.vstack([extract_features(text, [markers]) for text in texts])
    labels = {"shouting": np.arange(20) % 2 == 1, "never seen": np.zeros(20, bool)}
    models = {
        fault: FaultModel.fit(features, targets) for fault, targets in labels.items()
    }
    classifier = TextClassifier(dict.fromkeys(models, markers), models)
    classifier.save(spark, str(tmp_path))
    loaded = TextClassifier.load(spark, str(tmp_path))
    assert loaded.markers == classifier.markers
    assert list(map(loaded.evidence, texts)) == list(map(classifier.evidence, texts))
    with pytest.raises(FileExistsError):
        classifier.save(spark, str(tmp_path))
