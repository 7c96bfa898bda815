"""Tests for token store encoding, perfect hashing and write/read round trips."""

import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.perfect_hash import bucket_indices, find_displacements, slot_indices
from orderloom.llm.token_store import TokenStore, write_token_store
from orderloom.llm.tokenizing import BatchEncoder, read_tokenizer
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    rng = random.Random(8)
    fragments = [
        *"   \n\n\t\r\0\x1c\x85\xa0\u2003\u3000\ufeff'<1.é€я",
        "s",
        "word",
        "<|endoftext|>",
    ]
    fragments += [*"àíß×ɏҁ҂,|", " the", "'ll"]
    encoder = BatchEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for max_fragments in (0, 12, 12):
        sizes = rng.choices(range(max_fragments + 1), k=2000)
        texts = ["".join(rng.choices(fragments, k=size)) for size in sizes]
        token_ids, token_counts = encoder.encode(pa.array(texts, pa.binary()))
        actual = [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, token_counts.cumsum()[:-1])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("keys", [1, 2, 3, 4, 7, 64, 20_000])
def test_hash_is_perfect_and_minimal(keys):
    bucket_hashes, slot_hashes = np.random.default_rng(keys).integers(
        2**64, size=(2, keys), dtype=np.uint64
    )
    displacements = find_displacements(bucket_hashes, slot_hashes)
    slots = slot_indices(
        slot_hashes, displacements[bucket_indices(bucket_hashes, keys)], keys
    )
    assert sorted(slots) == list(range(keys))


def test_lookup_returns_edge_case_rows_and_skips_missing_keys(spark, tmp_path, ids_of):
    store_dir = tmp_path / "a store"
    write_token_store(
        documents(spark, EDGE_CASE_DOCUMENTS), str(store_dir), read_tokenizer(), 2
    )
    # Simulate a partial file left behind by a failed task.
    (store_dir / "shards" / "000000000-lost.bin").write_bytes(b"\1\2\3")
    store = TokenStore.open(str(store_dir))
    missing_keys_df = make_df(
        spark, {"doc_id": "bigint", "copy": "bigint"}, [(n, 3) for n in range(200)]
    )
    fetched_df = store.fetch(
        store.catalog(spark).select("doc_id", "copy").union(missing_keys_df)
    )
    expected = [
        (n, np.array(ids_of(text), "<u4").tobytes())
        for n, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(fetched_df.select("doc_id", "ids"), expected)
    assert store.get(1).tolist() == [2]
    assert store.get(None).tolist() == ids_of(EDGE_CASE_DOCUMENTS[6][1])
    assert store.get(4, copy=2) is not None and store.get(5) is None
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(store_dir), read_tokenizer(), 2)


def test_handles_32_bit_token_ids_and_empty_input(spark, tmp_path):
    uint32_store = write_token_store(
        documents(spark, [(1, "")]), f"{tmp_path}/a", read_tokenizer(), 70_000
    )
    assert uint32_store.get(1).tolist() == [70_000]
    assert (
        Path(tmp_path, "a/shards", *uint32_store.shard_files).read_bytes()
        == b"\x70\x11\1\0"
    )
    empty_store = write_token_store(
        documents(spark, []), f"{tmp_path}/b", read_tokenizer(), 2
    )
    assert (
        empty_store.get(1) is None
        and empty_store.fetch(empty_store.catalog(spark)).count() == 0
    )


def test_query_matches_per_document_encoding(spark, tiny_dir, ids_of):
    expected, offset = [], 0
    for doc_id, text, *_ in collect_sorted_rows(
        queries.read_table(spark, tiny_dir, "documents")
    ):
        token_ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, tiny_dir), expected)
