"""End-to-end tests that chain CLI commands, feeding earlier outputs into later commands."""

import os

import pytest

from orderloom.llm.cli import main
from orderloom.llm.tokenizing import DEFAULT_TOKENIZER
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, make_embeddings, make_random_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a command runner for tables in ``tmp_path``. Outputs are named after the command."""

    def run_command(command: str, table: str, *options: str) -> None:
        main(
            [
                command,
                f"--input={tmp_path / table}",
                f"--output={tmp_path / command}",
                *options,
            ]
        )

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that reads selected columns of a table in ``tmp_path`` as sorted rows."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / table)).selectExpr(*columns)
        )

    return read_rows


def test_cleaning_and_mixing_commands(spark, tmp_path, run, read):
    texts = {n: make_random_text(n, 100) for n in range(20)}
    texts |= {n: f"{texts[n]}{n} {make_random_text(99, 100)}" for n in (0, 1)} | {
        20: texts[2]
    }
    # Synthetic junk documents: uppercase words with exclamation marks.
    texts |= {
        n: make_random_text(n, 100).upper().replace(" ", "!! ") for n in range(30, 50)
    }
    docs_df = documents(
        spark, [(n, text, "https://a.test/") for n, text in texts.items()]
    )
    docs_df.write.parquet(f"{tmp_path}/docs")
    docs_df.selectExpr("doc_id", "doc_id >= 30 AS junk").write.parquet(
        f"{tmp_path}/labels"
    )

    run("train-classifier", "docs", f"--labels={tmp_path}/labels")
    run("filter", "docs", f"--model={tmp_path}/train-classifier", "--url-column=source")
    run("deduplicate", "filter")
    run("cut-passages", "deduplicate")
    run("mix", "cut-passages", '--weights={"https://a.test/": 1}', "--share=2")
    cleaned_rows = [
        (n, f"{make_random_text(n, 100)}{n}" if n < 2 else texts[n]) for n in range(20)
    ]
    assert read("mix", "doc_id", "text") == sorted(cleaned_rows * 2)


def test_score_tokenize_batch_and_shard_commands(spark, tmp_path, run, read):
    documents(spark, [(n, make_random_text(n, 30)) for n in range(8)]).write.parquet(
        f"{tmp_path}/docs"
    )
    run("train-language-model", "docs")
    run("score", "docs", f"--model={tmp_path}/train-language-model")
    assert read("score", "doc_id", "n_known") == [(n, 31) for n in range(8)]

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    run("tokenize", "docs", f"--tokenizer={tokenizer_path}", "--end-id=2")
    run("batch", "tokenize/catalog", "--length-column=n_tokens")
    assert read("batch", "doc_id", "n_tokens") == read(
        "tokenize/catalog", "doc_id", "n_tokens"
    )

    run("shard", "docs", "--shards=2")
    assert read("shard", "COUNT(DISTINCT record.doc_id)", "COUNT(DISTINCT shard)") == [
        (8, 2)
    ]


def test_vector_linking_and_search_commands(spark, tmp_path, run, read):
    embeddings_df = make_embeddings(
        spark, [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])]
    )
    embeddings_df.write.parquet(f"{tmp_path}/vectors")
    run("link-vectors", "vectors")
    assert read("link-vectors", "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]
    run("index", "vectors")
    run("search", "vectors", f"--model={tmp_path}/index", "--neighbours=1")
    assert read("search", "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]
