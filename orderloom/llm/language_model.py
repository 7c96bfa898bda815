"""Text scoring with a neural language model trained on the corpus itself.

A text is tokenised into words, with A-Z lowercased, followed by one end token. The network (see
``log_bilinear``) predicts *units* (word classes): each of the most frequent tokens has its own
unit, and all others are grouped by suffix. A unit's probability is split among its tokens in
proportion to their add-one smoothed training counts, and every suffix group reserves a count of
one for unseen words. Every word therefore has a probability regardless of vocabulary size, and the
probabilities sum to one in every context.

Token counts remain a distributed table. A bounded lexicon of the most frequent tokens is broadcast
to tasks, and the remaining counts are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.documents import text_bytes
from orderloom.llm.execution import rebatch_by_text_size, workspace
from orderloom.llm.log_bilinear import ContrastiveTrainer, LogBilinear
from orderloom.llm.saved_models import read_model, write_model
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import stage

_MAX_LEXICON_TOKEN_LENGTH = 48
_SUFFIX_BYTES = 2
_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Network architecture and training hyperparameters.

    The corpus is split into ``training_parts`` shards that are processed in sequence. For each
    shard, every task trains on its partition and the parameters are averaged, for one epoch in
    total. ``lexicon_size`` limits the broadcast size and does not affect scores as long as it is
    well above ``own_units``.
    """

    own_units: int = 256
    ending_groups: int = 256
    context: int = 3
    dimensions: int = 16
    noise_units: int = 12
    learning_rate: float = 0.15
    training_parts: int = 3
    lexicon_size: int = 400_000


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    For each token, ``kind`` is its index into ``distinct``, ``text`` is the index of its text and
    ``place`` is its position in that text.
    """

    distinct: pa.Array
    kind: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise UTF-8 texts. The end token is the empty string after an appended space."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).view(pa.string()), "", " "
        )
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.ascii_lower(padded))
        )
        encoded = token_lists.flatten().view(pa.binary()).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        positions = (
            np.arange(len(text_indices)) - token_lists.offsets.to_numpy()[text_indices]
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, positions
        )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens by descending count, and each unit's add-one smoothed total."""

    tokens: pa.Array
    counts: np.ndarray
    unit_masses: np.ndarray
    ending_groups: int

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the fields as a dict, so executors can unpickle them without this package."""
        return spark.sparkContext.broadcast(vars(self))

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. Tokens missing from the lexicon have count 0."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        own_units = self.ending_groups + ranks
        units = np.where(
            own_units < len(self.unit_masses),
            own_units,
            _suffix_groups(tokens, self.ending_groups),
        )
        return units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the ``counts`` of all training tokens."""

    network: LogBilinear
    lexicon: Broadcast
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    settings: ModelSettings

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model from a folder written by ``save``."""
        saved = read_model(spark, folder)
        network = LogBilinear(
            *(np.array(param, np.float32) for param in saved["network"])
        )
        settings = ModelSettings(**saved["settings"])
        lexicon, *totals = _build_lexicon(saved["counts"], settings)
        return cls(
            network, lexicon.broadcast(spark), saved["counts"], *totals, settings
        )

    def save(self, folder: str) -> None:
        """Write the model to a new or empty folder."""
        fields = {"network": self.network.parts, "settings": asdict(self.settings)}
        write_model(self.counts.sparkSession, folder, fields, counts=self.counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each row's full text as ``score``.

        ``base_score`` is the log10 probability under an add-one smoothed unigram model,
        ``n_known`` counts the tokens seen in training, and ``perplexity`` is per token. Null or
        empty text is scored as just the end token. Null and duplicate ids are scored normally,
        other columns are ignored, and empty input returns no rows.
        """
        with workspace(docs.sparkSession, "scores") as scratch:
            scored = self._score_with_lexicon(docs)
            scored = scratch.stage(
                scored.withColumn("row", F.monotonically_increasing_id())
            )
            unlisted_tokens = scored.select("row", F.explode("unlisted").alias("token"))
            rare_counts = lookup_join(unlisted_tokens, self.counts, "token").groupBy(
                "row"
            )
            rare_counts = rare_counts.agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
            combined = scored.drop("unlisted").join(rare_counts, "row", "left")
            combined = stage(combined.fillna(0, ["n_rare", "log_rare"]))
        log_counts = F.col("log_listed") + F.col("log_rare")
        log_total = F.log10(F.lit(self.train_tokens + self.distinct_tokens + 1))
        return combined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.col("n_rare")).alias("n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_shares")).alias("score"),
        ).withColumn("perplexity", F.expr("POWER(10, -score / n_tokens)"))

    def _score_with_lexicon(self, docs: DataFrame) -> DataFrame:
        """Compute each text's score terms, except the counts of tokens missing from the lexicon."""
        network = self.network
        lexicon_broadcast = self.lexicon

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(**lexicon_broadcast.value)
            for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
                tokens = Tokens.of(batch["text"])
                units, counts = (
                    x[tokens.kind] for x in lexicon.look_up(tokens.distinct)
                )
                log_probs = network.log_probabilities(
                    network.contexts(units, tokens.place), units
                )
                log_shares = (log_probs - np.log(lexicon.unit_masses)[units]) / np.log(
                    10
                )
                n_tokens = np.bincount(tokens.text)
                n_unlisted = np.bincount(tokens.text[counts == 0], minlength=len(batch))
                unlisted = tokens.distinct.take(tokens.kind[counts == 0])
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "n_listed": n_tokens - n_unlisted,
                    "log_listed": np.bincount(tokens.text, np.log10(counts + 1)),
                    "log_shares": np.bincount(tokens.text, log_shares),
                    "unlisted": pa.ListArray.from_arrays(
                        [0, *n_unlisted.cumsum()], unlisted
                    ),
                }
                yield pa.record_batch(columns)

        return _select_texts(docs).mapInArrow(
            score_batches,
            "doc_id bigint, n_tokens bigint, n_listed bigint, log_listed double,"
            " log_shares double, unlisted array<binary>",
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count and train on every token of every row. With empty input, all words are unseen.

    Tasks train in parallel, so the network depends slightly on how the rows are partitioned.
    """
    texts = _select_texts(docs)
    with workspace(docs.sparkSession, "counts"):
        counts = stage(_count_tokens(texts, settings.ending_groups))
    lexicon, train_tokens, distinct_tokens = _build_lexicon(counts, settings)
    lexicon_broadcast = lexicon.broadcast(docs.sparkSession)
    unigram = lexicon.unit_masses / lexicon.unit_masses.sum()
    network = LogBilinear.untrained(unigram, settings.context, settings.dimensions)
    for shard_id in range(settings.training_parts):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(settings.training_parts)) == shard_id
        )
        trainer = ContrastiveTrainer(
            network, unigram, settings.noise_units, settings.learning_rate
        )
        network = _train_and_average(shard, trainer, lexicon_broadcast)
    return LanguageModel(
        network, lexicon_broadcast, counts, train_tokens, distinct_tokens, settings
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))


def _suffix_groups(tokens: pa.Array, n_groups: int) -> np.ndarray:
    suffixes = pc.binary_slice(
        pc.binary_reverse(tokens), 0, _SUFFIX_BYTES
    ).dictionary_encode()
    group_ids = [crc32(suffix) % n_groups for suffix in suffixes.dictionary.to_pylist()]
    return np.array(group_ids, np.int32)[suffixes.indices.to_numpy()]


def _count_tokens(texts: DataFrame, n_groups: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 2 * _BATCH_BYTES):
            tokens = Tokens.of(batch["text"])
            columns = [
                tokens.distinct,
                _suffix_groups(tokens.distinct, n_groups),
                np.bincount(tokens.kind),
            ]
            yield pa.record_batch(columns, ["token", "ending", "count"])

    partial_counts = texts.mapInArrow(
        count_batches, "token binary, ending int, count bigint"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _build_lexicon(
    counts: DataFrame, settings: ModelSettings
) -> tuple[Lexicon, int, int]:
    """Return the lexicon and the total and distinct numbers of training tokens."""
    # Counts are binned into at most 504 log-scale levels, so the summary has a bounded size. It
    # gives the minimum level at which tokens fit the lexicon, avoiding a global vocabulary sort.
    is_short = F.length("token") <= _MAX_LEXICON_TOKEN_LENGTH
    binned = counts.withColumn(
        "level", F.when(is_short, F.floor(8 * F.log2("count"))).otherwise(-1)
    )
    summary = (
        binned.groupBy("ending", "level").agg(F.count("*"), F.sum("count")).toArrow()
    )
    suffix_group, level, n_distinct, occurrences = (
        column.to_numpy() for column in summary.columns
    )
    cumulative_distinct = np.bincount(level[level >= 0], n_distinct[level >= 0])[
        ::-1
    ].cumsum()
    min_level = int((cumulative_distinct > settings.lexicon_size).sum())

    entries = binned.filter(F.col("level") >= min_level).drop("level").toArrow()
    entries = entries.sort_by([("count", "descending"), ("token", "ascending")])
    top_tokens = entries.slice(0, settings.own_units)
    top_masses = top_tokens["count"].to_numpy() + 1
    group_masses = 1.0 + np.bincount(
        suffix_group, n_distinct + occurrences, settings.ending_groups
    )
    np.subtract.at(group_masses, top_tokens["ending"].to_numpy(), top_masses)
    lexicon = Lexicon(
        entries["token"].combine_chunks().cast(pa.binary()),
        entries["count"].to_numpy(),
        np.concatenate([group_masses, top_masses]),
        settings.ending_groups,
    )
    return lexicon, int(occurrences.sum()), int(n_distinct.sum())


def _train_and_average(
    texts: DataFrame, trainer: ContrastiveTrainer, lexicon_broadcast: Broadcast
) -> LogBilinear:
    """Train one model replica per task and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(**lexicon_broadcast.value)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            tokens = Tokens.of(batch["text"])
            units = lexicon.look_up(tokens.distinct)[0][tokens.kind]
            trainer.learn(trainer.model.contexts(units, tokens.place), units)
        if trainer.tokens_seen:
            yield pa.record_batch(
                {"weight": [trainer.tokens_seen], "flat": [trainer.model.flat()]}
            )

    averages = (
        texts.mapInArrow(train_partition, "weight bigint, flat array<float>")
        .select("weight", F.posexplode("flat").alias("parameter", "value"))
        .groupBy("parameter")
        .agg(F.expr("SUM(weight * DOUBLE(value)) / SUM(weight) AS value"))
        .toArrow()
    )
    if not len(averages):
        return trainer.model
    return trainer.model.with_values(averages.sort_by("parameter")["value"].to_numpy())
