"""End-to-end tests that the output batches reflect every stage of the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.sources.scratch import stage
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_random_text


def test_pipeline_filters_deduplicates_mixes_and_packs_documents(spark, tmp_path):
    passage = make_random_text(999, 60)
    texts = {n: make_random_text(n, 200) for n in range(60)}
    texts |= {n: f"{texts[n]}{n} {passage}" for n in (0, 1)}
    texts |= {100: texts[2], 101: f"{texts[3]} and more"}
    # Synthetic low-quality documents: uppercase words with exclamation marks.
    texts |= {
        200 + n: make_random_text(200 + n, 200).upper().replace(" ", "!! ")
        for n in range(20)
    }
    docs = [
        {
            "doc_id": n,
            "text": t,
            "lang": "en",
            "source": "abc"[n % 3],
            "n_chars": len(t),
        }
        for n, t in texts.items()
    ]
    labels = [
        {"doc_id": n, "quality": int(n < 200), "toxic": 0} for n in texts if n % 2
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    batches_df = corpus_pipeline.run(spark, str(tmp_path))
    sequences = collect_sorted_rows(batches_df.select("doc_id", "n_tokens"))
    assert {(0, 201), (3, 201)} <= set(sequences) <= {(n, 201) for n in range(60)}
    source_counts = [sum(n % 3 == source for n, _ in sequences) for source in range(3)]
    assert all(
        abs(count - 60 * weight / 8) <= 0.5
        for count, weight in zip(source_counts, (5, 2, 1))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path, rows):
    schema = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
    make_df(spark, schema, [(4, None, 0), (None, 1, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = documents(spark, rows).selectExpr(
        "*", "STRING(NULL) AS lang", "BIGINT(NULL) AS n_chars"
    )
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)))
        row_counts.append(docs_df.count())
    # The three short texts are upsampled 3x, and the long text is split into 18 sequences.
    assert row_counts == ([5, 4, 4, 10, 27] if rows else [0] * 5)
