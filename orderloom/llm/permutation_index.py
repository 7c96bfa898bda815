"""Approximate inner-product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, sorted by angle. Vectors with similar directions
have similar pivot rankings, as measured by Spearman's footrule. The index is hash-partitioned into
shards by id. Within a shard, each pivot has an inverted file listing the vectors that rank it, so
a query's footrule distances can be computed from the posting lists of its own pivots. The top
candidates from each shard are reranked by exact inner product.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.saved_models import read_model, write_model
from orderloom.llm.vectors import (
    as_lists,
    as_matrix,
    normalize_rows,
    paired_inner_products,
    filter_valid_vectors,
)
from orderloom.sources.scratch import stage

_QUERY_BATCH_SIZE = 128
_RANK_BATCH_SIZE = 1024
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a permutation index.

    The ``pivots`` are selected from a sample of at most ``sample_rows``, but every row is indexed.
    Each vector stores its ``prefix`` nearest pivots. Each task holds a shard of about
    ``shard_rows`` vectors and a query block of similar size, and reranks the top ``candidates``
    for each query.
    """

    pivots: int = 1024
    prefix: int = 128
    sample_rows: int = 4096
    shard_rows: int = 4096
    candidates: int = 400


class InvertedFiles:
    """Inverted index from each pivot to the rows whose prefix contains it, with rank weights."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._rows, self._prefix = permutations.shape
        by_pivot = np.argsort(permutations, axis=None, kind="stable")
        rows, ranks = np.divmod(by_pivot, self._prefix)
        offsets = np.bincount(permutations.ravel(), minlength=pivots).cumsum()[:-1]
        self._sum_type = np.min_scalar_type(self._prefix * (self._prefix + 1))
        weights = (self._prefix - ranks).astype(self._sum_type)
        self._files = list(
            zip(np.split(rows, offsets), np.split(weights[:, None], offsets))
        )

    def footrule(self, permutations: np.ndarray) -> np.ndarray:
        """Return the footrule distance from each query to each row.

        Unranked pivots are treated as ranked just after the prefix. Weights decrease from
        ``prefix`` to 1 along a ranking, and each shared pivot subtracts twice its smaller weight
        from the distance between two disjoint rankings.
        """
        query_weights = np.zeros((len(self._files), len(permutations)), self._sum_type)
        query_weights[permutations, np.arange(len(permutations))[:, None]] = range(
            self._prefix, 0, -1
        )
        overlap = np.zeros((self._rows, len(permutations)), self._sum_type)
        for pivot in np.unique(permutations):
            rows, weights = self._files[pivot]
            overlap[rows] += np.minimum(weights, query_weights[pivot])
        return self._prefix * (self._prefix + 1) - 2 * overlap.T


@dataclass(frozen=True)
class Pivots:
    """Unit pivot ``vectors`` and a linear fit of cosine similarity to footrule distance."""

    vectors: np.ndarray
    prefix: int
    cosine_per_step: float = 0.0
    cosine_at_zero: float = 1.0

    @classmethod
    def choose(cls, sample: np.ndarray, num_pivots: int, prefix: int) -> "Pivots":
        """Pick by farthest-first traversal, so that a crowd of near copies yields one pivot."""
        unit_vectors = normalize_rows(sample)
        selected = []
        max_similarity = np.full(len(unit_vectors), -np.inf)
        for _ in range(min(num_pivots, len(unit_vectors))):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, unit_vectors @ unit_vectors[selected[-1]]
            )
        pivots = cls(
            unit_vectors[selected].astype(np.float32), min(prefix, len(selected))
        )

        indexed = unit_vectors[1::2][:_RANK_BATCH_SIZE]
        queries = unit_vectors[::2][:_QUERY_BATCH_SIZE]
        if not len(indexed):
            return pivots
        distances = InvertedFiles(pivots.rank(indexed), len(selected)).footrule(
            pivots.rank(queries)
        )
        if not np.ptp(distances):
            return pivots
        slope, intercept = np.polyfit(
            distances.ravel(), (queries @ indexed.T).ravel(), 1
        )
        return cls(pivots.vectors, pivots.prefix, float(slope), float(intercept))

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each row's nearest pivots, nearest first."""
        rankings = []
        for start in range(0, len(vectors), _RANK_BATCH_SIZE):
            unit_vectors = normalize_rows(
                vectors[start : start + _RANK_BATCH_SIZE]
            ).astype(np.float32)
            neg_cosines = -unit_vectors @ self.vectors.T
            nearest = np.argpartition(neg_cosines, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            order = np.take_along_axis(neg_cosines, nearest, axis=1).argsort(axis=1)
            rankings.append(np.take_along_axis(nearest, order, axis=1).astype(np.int16))
        return np.vstack(rankings)

    def with_permutations(self, vectors: DataFrame) -> DataFrame:
        """Keep valid vectors that match the pivots' dimension and add their ``permutation``."""

        @F.arrow_udf("array<smallint>")
        def rank_pivots(embeddings: pa.Array) -> pa.Array:
            return as_lists(self.rank(as_matrix(embeddings)))

        valid_vectors = filter_valid_vectors(vectors).filter(
            F.col("dimensions") == self.vectors.shape[1]
        )
        return valid_vectors.select(
            "vec_id", "embedding", rank_pivots("embedding").alias("permutation")
        )


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots and a materialized table of the indexed vectors with their permutations."""

    pivots: Pivots
    entries: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PermutationIndex":
        """Index the vectors whose dimension is the most common one in the sample.

        A row is skipped, both when indexing and when querying, if its id is null or its vector is
        null, is zero, has a different dimension or has a null or non-finite component. Rows are
        deduplicated by id, keeping the lexicographically smallest vector.
        """
        valid_vectors = stage(_deduplicate_by_id(vectors))
        shuffled = valid_vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        sample = shuffled.limit(settings.sample_rows).toArrow()
        if len(sample):
            dims = sample["dimensions"].to_numpy()
            sample_vectors = as_matrix(
                sample["embedding"].filter(dims == np.bincount(dims).argmax())
            )
        else:
            sample_vectors = np.ones((1, 1))
        pivots = Pivots.choose(sample_vectors, settings.pivots, settings.prefix)
        return cls(pivots, stage(pivots.with_permutations(valid_vectors)), settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PermutationIndex":
        """Load an index from a folder written by ``save``."""
        saved = read_model(spark, folder)
        vectors = np.array(saved["pivots"].pop("vectors"), np.float32)
        pivots = Pivots(vectors, **saved["pivots"])
        return cls(pivots, saved["entries"], IndexSettings(**saved["settings"]))

    def save(self, folder: str) -> None:
        """Write the index to a new or empty folder."""
        fields = {"pivots": asdict(self.pivots), "settings": asdict(self.settings)}
        write_model(self.entries.sparkSession, folder, fields, entries=self.entries)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top ``k`` matches for each query by inner product.

        The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. A query never matches its
        own id. Scores are exact, in double precision, with ties broken by the smaller id. If there
        are fewer than ``k`` other vectors, all are returned. The result is empty if there are no
        other vectors or no queries.
        """
        query_entries = stage(
            self.pivots.with_permutations(_deduplicate_by_id(queries))
        )
        num_shards, num_blocks = (
            max(1, -(-df.count() // self.settings.shard_rows))
            for df in (self.entries, query_entries)
        )
        pivots = self.pivots
        num_candidates = max(self.settings.candidates, k + 1)

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            batches = list(_search_shard(shard, query_block, pivots, num_candidates, k))
            return pa.Table.from_batches(batches, _RESULT_SCHEMA)

        matches = (
            _partition_and_replicate(
                self.entries, "shard", num_shards, "block", num_blocks
            )
            .cogroup(
                _partition_and_replicate(
                    query_entries, "block", num_blocks, "shard", num_shards
                )
            )
            .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return matches.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    deduplicated = (
        filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition rows by id and replicate them to each partition of the other cogroup side."""
    partitioned = df.withColumn(
        partition_col,
        F.pmod(F.xxhash64(F.lit(partition_col), "vec_id"), F.lit(num_partitions)),
    )
    replicated = partitioned.withColumn(
        replica_col, F.expr(f"EXPLODE(SEQUENCE(0L, {num_replicas - 1}))")
    )
    return replicated.groupBy("shard", "block")


def _search_shard(
    shard: pa.Table, query_block: pa.Table, pivots: Pivots, num_candidates: int, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(shard):
        return
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    norms = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1).astype(np.float32)
    inverted_files = InvertedFiles(
        as_matrix(shard["permutation"], np.int16), len(pivots.vectors)
    )
    for queries in query_block.to_batches(_QUERY_BATCH_SIZE):
        distances = inverted_files.footrule(as_matrix(queries["permutation"], np.int16))
        cosines = distances.astype(np.float32, order="C") * pivots.cosine_per_step
        # Permutations only capture direction, so scale by norm. Equal norms give footrule order.
        candidates = _top_k_indices(
            (cosines + pivots.cosine_at_zero) * norms, min(num_candidates, len(ids))
        )

        query_ids = queries["vec_id"].to_numpy()[:, None]
        query_indices = np.repeat(np.arange(len(queries)), candidates.shape[1])
        query_vectors = as_matrix(queries["embedding"])
        scores = paired_inner_products(
            query_vectors, query_indices, vectors, candidates.ravel()
        )
        scores, match_ids = scores.reshape(candidates.shape), ids[candidates]
        top_k = _top_k_indices(
            np.where(match_ids == query_ids, -np.inf, scores),
            min(k, match_ids.shape[1]),
        )
        scores, match_ids = (
            np.take_along_axis(x, top_k, axis=1) for x in (scores, match_ids)
        )
        not_self = match_ids != query_ids
        columns = [
            np.broadcast_to(query_ids, match_ids.shape)[not_self],
            match_ids[not_self],
            scores[not_self],
        ]
        yield pa.record_batch(columns, _RESULT_SCHEMA)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return sorted column indices of each row's ``k`` largest values; lower indices win ties."""
    kth_largest = np.partition(values, -k, axis=1)[:, [-k]]
    mask = values >= kth_largest
    for row in np.flatnonzero((excess := mask.sum(axis=1) - k) > 0):
        mask[row, np.flatnonzero(values[row] == kth_largest[row])[-excess[row] :]] = (
            False
        )
    return np.flatnonzero(mask).reshape(-1, k) % values.shape[1]
