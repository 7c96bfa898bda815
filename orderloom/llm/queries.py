"""Queries that run the corpus operators with production settings on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.documents import text_bytes, word_count
from orderloom.llm.embedding_dedup import link_near_vectors
from orderloom.llm.language_model import train_language_model
from orderloom.llm.length_buckets import batch_by_length
from orderloom.llm.mixing import cyclic_weights, plan_mix
from orderloom.llm.order_minhash import near_duplicate_classes
from orderloom.llm.permutation_index import PermutationIndex
from orderloom.llm.quality import score_quality, train_classifier
from orderloom.llm.sharding import assign_shards
from orderloom.llm.suffix_dedup import remove_repeated_spans
from orderloom.llm.text_classifier import TextClassifier
from orderloom.llm.token_store import TokenStore, write_token_store
from orderloom.llm.tokenizing import read_tokenizer
from orderloom.sources.scratch import Scratch

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
SHARDS = 16
NEIGHBOURS = 20
QUERY_STRIDE = 20
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return source and language as the host and path columns, since documents have no URL."""
    return F.col("source"), F.col("lang")


def train_labelled_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> TextClassifier:
    """Train a classifier for low-quality and toxic text from the ``labels`` table."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    )
    return train_classifier(docs, labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("CRC32(BINARY(STRING(doc_id))) % 7 <=> 2")
    scores = train_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to padded batches, counting one token per word plus an end token."""
    return batch_by_length(read_table(spark, data_dir, "documents"), word_count() + 1)


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being neither low quality nor toxic by text and site."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_labelled_classifier(spark, docs, data_dir), *document_site()
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store, then fetch each document's token ids by key and checksum them."""
    folder = Scratch(spark, "token-store").folder
    write_token_store(
        read_table(spark, data_dir, "documents"), folder, read_tokenizer(), END_ID
    )
    store = TokenStore.open(folder)
    return store.fetch(store.catalog(spark)).selectExpr(
        "doc_id", "start", "LENGTH(ids) DIV 4 AS n_tokens", "CRC32(ids) AS ids_crc32"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and connected component within its label."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"), F.col("label"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return PermutationIndex.build(vectors).search(queries, NEIGHBOURS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, cycling source weights through 5, 2 and 1."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 400 bytes or more and return a digest of each remaining text.

    ``n_passage_bytes`` counts the document's bytes in repeated passages of over 50 words, whether
    or not they were removed.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs, passage_words=PASSAGE_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - LENGTH(kept) AS n_removed",
        "BIGINT(SIZE(spans)) AS n_spans",
        "SHA2(kept, 256) AS kept_sha256",
        "AGGREGATE(passages, 0L, (n, span) -> n + span.end - span.start) AS n_passage_bytes",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 16 shards of nearly equal byte size."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("content"),
    )
    assigned = assign_shards(
        digests, SHARDS, F.col("size"), F.col("content"), F.col("doc_id")
    )
    return assigned.selectExpr(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )
