"""Build training batches from raw documents: filter, deduplicate, mix and pack.

Every stage takes a SparkSession, the previous stage's output, and the input table directory.
The first stage drops null, empty and blank texts, and the second drops duplicate rows. A null id,
source or language is treated as a regular value. Texts are never truncated, and extra columns of
any name are passed through until packing. An empty input produces no batches.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.documents import word_count
from orderloom.llm.execution import LOW_RESOURCE_CONF
from orderloom.llm.length_buckets import batch_by_length
from orderloom.llm.mixing import cyclic_weights, mix_sources
from orderloom.llm.order_minhash import drop_near_duplicates
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.queries import (
    SOURCE_WEIGHTS,
    document_site,
    train_labelled_classifier,
    read_table,
)
from orderloom.llm.suffix_dedup import drop_repeated_passages
from orderloom.session import temporary_settings
from orderloom.sources.scratch import Scratch

# A passage must exceed 50 words. Even short words take four bytes each, including the space.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as likely low-quality or toxic."""
    return drop_low_quality(
        docs, train_labelled_classifier(spark, docs, sf_dir), *document_site()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute ``n_chars``."""
    deduplicated_df = drop_repeated_passages(docs, PASSAGE_BYTES, PASSAGE_WORDS)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their id."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's words and end-of-document token into padded batches."""
    return batch_by_length(docs, word_count() + 1)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in shared storage.

    Each result is deleted as soon as the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for name, run_stage in STAGES:
        scratch = Scratch(spark, name)
        with previous_scratch, temporary_settings(spark, LOW_RESOURCE_CONF):
            docs = scratch.stage(run_stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs
