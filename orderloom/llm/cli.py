"""Prepare training data. Each command reads a Parquet table and writes a new directory."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.documents import text_bytes, word_count
from orderloom.llm.embedding_dedup import LinkSettings, link_near_vectors
from orderloom.llm.language_model import LanguageModel, train_language_model
from orderloom.llm.length_buckets import batch_by_length
from orderloom.llm.mixing import mix_sources, named_weights
from orderloom.llm.order_minhash import SketchSettings, drop_near_duplicates
from orderloom.llm.permutation_index import PermutationIndex
from orderloom.llm.quality import drop_low_quality, train_classifier, parse_url_site
from orderloom.llm.queries import document_site
from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.llm.suffix_dedup import drop_repeated_passages
from orderloom.llm.text_classifier import TextClassifier
from orderloom.llm.token_store import write_token_store
from orderloom.llm.tokenizing import read_tokenizer
from orderloom.session import build_session


def _train_classifier(docs: DataFrame, args: Namespace) -> None:
    """Train a classifier on labelled documents to detect quality issues."""
    spark = docs.sparkSession
    train_classifier(docs, spark.read.parquet(args.labels)).save(spark, args.output)


def _filter(docs: DataFrame, args: Namespace) -> None:
    """Drop documents predicted to be low quality based on their text and site."""
    classifier = TextClassifier.load(docs.sparkSession, args.model)
    site_cols = (
        parse_url_site(F.col(args.url_column)) if args.url_column else document_site()
    )
    drop_low_quality(docs, classifier, *site_cols).write.parquet(args.output)


def _deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each group of exact and near duplicates."""
    drop_near_duplicates(docs, SketchSettings(threshold=args.threshold)).write.parquet(
        args.output
    )


def _remove_repeated_passages(docs: DataFrame, args: Namespace) -> None:
    """Remove every long passage that occurs more than once."""
    drop_repeated_passages(docs, args.min_bytes).write.parquet(args.output)


def _mix(docs: DataFrame, args: Namespace) -> None:
    """Upsample and downsample documents to match the target source weights."""
    mix_sources(docs, named_weights(args.weights), args.share).write.parquet(
        args.output
    )


def _batch(docs: DataFrame, args: Namespace) -> None:
    """Batch documents by length to minimize padding."""
    length = F.col(args.length_column) if args.length_column else word_count() + 1
    batch_by_length(docs, length, args.max_length, args.batch_tokens).write.parquet(
        args.output
    )


def _train_language_model(docs: DataFrame, args: Namespace) -> None:
    """Train a language model on all documents."""
    train_language_model(docs).save(args.output)


def _score(docs: DataFrame, args: Namespace) -> None:
    """Compute each document's probability and perplexity under a language model."""
    LanguageModel.load(docs.sparkSession, args.model).score(docs).write.parquet(
        args.output
    )


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the corpus and write the token ids, indexed by document."""
    write_token_store(docs, args.output, read_tokenizer(args.tokenizer), args.end_id)


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle documents into shards of roughly equal size in bytes."""
    size_bytes = F.length(text_bytes()) + 1
    sharded_df = assign_shards(
        docs, args.shards, size_bytes, F.col("text"), F.col("doc_id")
    )
    write_shards(sharded_df, args.output)


def _link_vectors(vectors: DataFrame, args: Namespace) -> None:
    """Find clusters of near-duplicate embeddings."""
    group_key = F.col(args.group_column) if args.group_column else F.lit(0)
    link_near_vectors(vectors, group_key, LinkSettings(args.min_cosine)).write.parquet(
        args.output
    )


def _index(vectors: DataFrame, args: Namespace) -> None:
    """Index embeddings for inner product search."""
    PermutationIndex.build(vectors).save(args.output)


def _search(queries: DataFrame, args: Namespace) -> None:
    """Find each embedding's nearest neighbours in an index."""
    index = PermutationIndex.load(queries.sparkSession, args.model)
    index.search(queries, args.neighbours).write.parquet(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", *path_options, "output"):
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    add_command("train-classifier", _train_classifier, "labels")
    filter_parser = add_command("filter", _filter, "model")
    filter_parser.add_argument(
        "--url-column", help="gives the sites; else source and lang do"
    )
    dedup_parser = add_command("deduplicate", _deduplicate)
    dedup_parser.add_argument(
        "--threshold", type=float, default=SketchSettings.threshold
    )
    add_command("cut-passages", _remove_repeated_passages).add_argument(
        "--min-bytes", type=int, default=400
    )
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weights", type=json.loads, required=True, help='as in {"books": 3}'
    )
    mix_parser.add_argument(
        "--share", type=float, default=1.0, help="of the input's words"
    )
    batch_parser = add_command("batch", _batch)
    batch_parser.add_argument(
        "--length-column", help="gives the tokens; else words are counted"
    )
    batch_parser.add_argument("--max-length", type=int, default=4096)
    batch_parser.add_argument("--batch-tokens", type=int, default=65_536)

    add_command("train-language-model", _train_language_model)
    add_command("score", _score, "model")
    add_command("tokenize", _tokenize, "tokenizer").add_argument(
        "--end-id", type=int, required=True
    )
    add_command("shard", _shard).add_argument("--shards", type=int, required=True)

    link_parser = add_command("link-vectors", _link_vectors)
    link_parser.add_argument(
        "--group-column", help="compare only rows that agree in it"
    )
    link_parser.add_argument(
        "--min-cosine", type=float, default=LinkSettings.min_cosine
    )
    add_command("index", _index)
    add_command("search", _search, "model").add_argument(
        "--neighbours", type=int, default=20
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark.read.parquet(args.input), args)
