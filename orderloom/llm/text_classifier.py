"""A logistic regression classifier for text quality faults, such as junk or abuse.

Features are document statistics (character classes, and the length and repetition of words and
lines) and the frequency of *markers*: word stems associated with a fault in the training data.
Each feature is binarized at quantile thresholds, so that either extreme can indicate a fault.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.execution import map_rows
from orderloom.llm.saved_models import read_model, write_model

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"
_PUNCTUATION = b".,;:?'\"()-"
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_BYTE_CLASSES = [_LETTERS, _LETTERS.upper(), _DIGITS, _PUNCTUATION, _SYMBOLS, b"\n"]

_MAX_MARKERS = 2000
_STEM_BYTES = 5
_MARKER_DEVIATIONS = 2.0
_STEPS = 12
_RIDGE = 1.0
_NEWTON_STEPS = 12


@dataclass(frozen=True)
class FaultModel:
    """Logistic model over indicators, where indicator i is feature ``columns[i]`` > ``cuts[i]``."""

    columns: np.ndarray
    cuts: np.ndarray
    weights: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "FaultModel":
        """Fit ridge logistic regression by Newton's method; the model scores 0 if a class is absent."""
        if labels.all() or not labels.any():
            empty = np.zeros(0, int)
            return cls(
                empty, empty, empty, 0.0, (labels.sum() + 0.1) / (len(labels) + 1)
            )
        base_rate = labels.mean()
        levels = np.linspace(0, 1, _STEPS + 2)[1:-1]
        quantiles = [
            np.quantile(features[mask], levels, axis=0) for mask in (labels, ~labels)
        ]
        unique_quantiles = [np.unique(column) for column in np.vstack(quantiles).T]
        columns = np.repeat(
            np.arange(len(unique_quantiles)), [len(q) - 1 for q in unique_quantiles]
        )
        thresholds = np.concatenate([(q[1:] + q[:-1]) / 2 for q in unique_quantiles])

        design = np.column_stack(
            [features[:, columns] > thresholds, np.ones(len(labels), np.float32)]
        )
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (0.5 + 0.5 * np.tanh(design @ weights.astype(np.float32) / 2))[
                :, None
            ]
            hessian = design.T @ (design * probs * (1 - probs)) + _RIDGE * np.eye(
                len(weights)
            )
            gradient = design.T @ (probs[:, 0] - labels) + _RIDGE * weights
            weights -= np.linalg.solve(hessian, gradient)
        intercept = weights[-1] - np.log(base_rate / (1 - base_rate))
        return cls(
            columns, thresholds, weights[:-1], float(intercept), float(base_rate)
        )

    def evidence(self, features: np.ndarray) -> float:
        """Return the log-likelihood ratio of fault versus no fault for a text's features."""
        return float(
            self.weights @ (features[self.columns] > self.cuts) + self.intercept
        )


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with one model and one marker set per fault."""

    markers: dict[str, frozenset[bytes]]
    models: dict[str, FaultModel]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TextClassifier":
        """Load a classifier from a folder written by ``save``."""
        saved = read_model(spark, folder)
        markers = {}
        models = {}
        for fault, (columns, thresholds, weights, intercept, base_rate) in saved[
            "models"
        ].items():
            arrays = np.array(columns, int), np.array(thresholds), np.array(weights)
            markers[fault] = frozenset(map(bytes.fromhex, saved["markers"][fault]))
            models[fault] = FaultModel(*arrays, intercept, base_rate)
        return cls(markers, models)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier to a new or empty folder."""
        markers = {
            fault: sorted(map(bytes.hex, stems))
            for fault, stems in self.markers.items()
        }
        models = {fault: astuple(model) for fault, model in self.models.items()}
        write_model(spark, folder, {"markers": markers, "models": models})

    def evidence(self, text: bytes) -> list[float]:
        """Return the log-likelihood ratio for each fault, in the order of ``models``."""
        features = extract_features(text, list(self.markers.values()))
        return [
            model.evidence(row) for model, row in zip(self.models.values(), features)
        ]


def train_text_classifier(train_df: DataFrame, faults: Sequence[str]) -> TextClassifier:
    """Train on a bounded DataFrame of binary ``text`` and ``labels`` (true, false or null per fault).

    Stems are counted on the cluster; the driver collects about a dozen values per example and fault.
    """
    markers = [_find_markers(train_df, fault_idx) for fault_idx in range(len(faults))]

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, labels in rows:
            for fault_idx, (label, row) in enumerate(
                zip(labels, extract_features(text, markers))
            ):
                yield fault_idx, label, row

    schema = "fault int, label boolean, measures array<double>"
    features_df = map_rows(train_df.select("text", "labels"), featurize, schema)
    rows = sorted(features_df.filter("label IS NOT NULL").collect())
    models = {}
    for fault_idx, fault in enumerate(faults):
        fault_rows = [row for row in rows if row.fault == fault_idx]
        fault_labels = np.array([row.label for row in fault_rows], bool)
        models[fault] = FaultModel.fit(
            np.array([row.measures for row in fault_rows]), fault_labels
        )
    return TextClassifier(dict(zip(faults, markers)), models)


def _normalized_words(text: bytes) -> list[bytes]:
    return text.lower().translate(None, _PUNCTUATION + _SYMBOLS).split()


def extract_features(text: bytes, markers: Sequence[frozenset[bytes]]) -> np.ndarray:
    """Return one feature vector per marker set: document statistics, then marker frequencies."""
    words = _normalized_words(text)
    lines = text.splitlines()
    counts = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    text_stats = [
        *(
            1 - len(text.translate(None, byte_class)) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        len(words),
        n_bytes / n_words,
        np.log(len(counts) + 1) / np.log(n_words + 1),
        max(counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(map(len, set(lines))) / n_bytes,
    ]
    marker_hits = [
        [n for word, n in counts.items() if word[:_STEM_BYTES] in stems]
        for stems in markers
    ]
    return np.array(
        [
            [*text_stats, len(hits), sum(hits), sum(hits) / n_words]
            for hits in marker_hits
        ]
    )


def _find_markers(train_df: DataFrame, fault_idx: int) -> frozenset[bytes]:
    """Return the stems whose words occur in significantly more positive than negative examples."""

    def extract_stems(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, label in rows:
            yield [word[:_STEM_BYTES] for word in set(_normalized_words(text))], label

    labelled_df = train_df.select(
        "text", F.col("labels")[fault_idx].alias("label")
    ).dropna()
    markers_df = (
        map_rows(labelled_df, extract_stems, "stems array<binary>, label boolean")
        .select(F.explode("stems").alias("stem"), "label")
        .groupBy("stem")
        .agg(F.expr("(2 * COUNT_IF(label) - COUNT(*)) / SQRT(COUNT(*)) AS deviations"))
        .filter(F.col("deviations") >= _MARKER_DEVIATIONS)
        .orderBy(F.desc("deviations"), "stem")
        .limit(_MAX_MARKERS)
    )
    return frozenset(bytes(row.stem) for row in markers_df.collect())
