"""Token ids stored in raw binary shards, with constant-time lookup by document key.

A store is a directory with the layout below. All binary values are little-endian.

``shards/*.bin``
    Raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by
    ``doc_id`` across the numbered shards, and each is terminated by ``end_id``.
``index/*.idx``
    Keys are hash-partitioned across index files. Each file holds a minimal perfect hash function
    (see ``perfect_hash``) followed by one ``ENTRY_DTYPE`` record per key. A lookup reads one
    displacement and one entry, then checks the fingerprint to reject keys not in the store.
``catalog``
    A Parquet table of all keys and their global token offsets.
``manifest.json``
    Lists the committed files and is written last. Each task attempt uses a unique file name, so
    orphaned files from a lost executor are never read.

Tasks open the files with PyArrow, so the directory must be on a file system it supports.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from orderloom.llm.documents import text_bytes
from orderloom.llm.execution import (
    map_rows,
    choose_partition_count,
    rebatch_by_text_size,
    workspace,
)
from orderloom.llm.perfect_hash import (
    bucket_count,
    bucket_indices,
    find_displacements,
    slot_indices,
)
from orderloom.llm.tokenizing import BatchEncoder
from orderloom.operators.joins import with_group_aggregates
from orderloom.sources import files

ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")]
)

_DISPLACEMENT_DTYPE = np.dtype("<i4")
_KEY_SCHEMA = "doc_id bigint, copy bigint"
_PART_SEED, _BUCKET_SEED, _FINGERPRINT_SEED = range(3)
_PROBE_BATCH_SIZE = 4096
# Maximum number of tasks probing one index file, and number of token ids per shard read chunk.
_PROBING_TASKS = 16
_IDS_PER_CHUNK = 1 << 18

Key = tuple[int | None, int]


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, keyed by ``doc_id`` and zero-based ``copy`` number."""

    folder: str
    id_type: str
    shard_files: list[str]
    shard_starts: list[int]
    index_files: list[str | None]
    index_keys: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at an absolute path or URI. Does not require a Spark session."""
        with _open_file(f"{folder}/manifest.json") as file:
            return cls(**{**json.loads(file.read()), "folder": folder})

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return all keys with their ``start`` and ``n_tokens``."""
        return spark.read.parquet(f"{self.folder}/catalog")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids using three small reads, or None if the key is missing."""
        partition_id = _index_partition((doc_id, copy), len(self.index_files))
        for _, shard, offset, length in self._probe(
            partition_id, iter([(doc_id, copy)])
        ):
            with self._open_shard(shard) as file:
                return _read_ids(file, self.id_type, offset, length)
        return None

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the key, ``start`` and ``ids`` for each row of ``keys_df`` found in the store.

        ``start`` is the document's global token offset. ``ids`` is a binary column of
        little-endian uint32 values, readable with ``numpy.frombuffer``.
        """

        def assign_partitions(rows: Iterator[Key]) -> Iterator[tuple]:
            return (
                (_index_partition(key, len(self.index_files)), *key) for key in rows
            )

        def probe_index(rows: Iterator[tuple]) -> Iterator[tuple]:
            for partition_id, group in groupby(rows, itemgetter(0)):
                for key, *location in self._probe(
                    partition_id, (row[1:] for row in group)
                ):
                    yield *location, *key

        def read_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
            for shard, group in groupby(rows, itemgetter(0)):
                with self._open_shard(shard) as file:
                    for _, offset, length, *key in group:
                        ids = _read_ids(file, self.id_type, offset, length).astype(
                            "<u4"
                        )
                        yield *key, self.shard_starts[shard] + offset, ids.tobytes()

        partitioned_df = map_rows(
            keys_df.select("doc_id", "copy"),
            assign_partitions,
            f"part int, {_KEY_SCHEMA}",
        )
        partitioned_df = partitioned_df.repartition(
            "part", F.hash("doc_id", "copy") % _PROBING_TASKS
        )
        location_schema = f"shard int, offset bigint, length bigint, {_KEY_SCHEMA}"
        locations_df = map_rows(
            partitioned_df.sortWithinPartitions("part"), probe_index, location_schema
        )
        num_partitions = choose_partition_count(
            keys_df.sparkSession, len(self.shard_files), 1
        )
        locations_df = locations_df.repartition(
            num_partitions, "shard", F.expr(f"offset DIV {_IDS_PER_CHUNK}")
        )
        sorted_df = locations_df.sortWithinPartitions("shard", "offset")
        return map_rows(
            sorted_df, read_tokens, f"{_KEY_SCHEMA}, start bigint, ids binary"
        )

    def _probe(
        self, partition_id: int, keys: Iterator[Key]
    ) -> Iterator[tuple[Key, int, int, int]]:
        """Yield ``(key, shard, offset, length)`` for each key found in one index file."""
        if not (num_keys := self.index_keys[partition_id]):
            return
        entries_offset = bucket_count(num_keys) * _DISPLACEMENT_DTYPE.itemsize
        with _open_file(
            f"{self.folder}/index/{self.index_files[partition_id]}"
        ) as file:
            while key_batch := list(islice(keys, _PROBE_BATCH_SIZE)):
                bucket_hashes, fingerprints = _hash_keys(key_batch)
                displacements = _read_items(
                    file,
                    _DISPLACEMENT_DTYPE,
                    bucket_indices(bucket_hashes, num_keys),
                    0,
                )
                slots = slot_indices(fingerprints, displacements, num_keys)
                entries = _read_items(file, ENTRY_DTYPE, slots, entries_offset)
                for i in np.flatnonzero(entries["fingerprint"] == fingerprints):
                    yield key_batch[i], *entries[i].item()[1:]

    def _open_shard(self, shard: int) -> pa.NativeFile:
        return _open_file(f"{self.folder}/shards/{self.shard_files[shard]}")


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = 80 << 20,
    keys_per_index: int = 500_000,
) -> TokenStore:
    """Tokenize documents without truncation and write a store to a new or empty directory.

    ``tokenizer`` is a JSON tokenizer definition. Writes roughly one shard per ``shard_bytes`` of
    text and one index file per ``keys_per_index`` documents. Null or empty text is stored as just
    ``end_id``. A null ``doc_id`` is a valid key and sorts first. Rows with duplicate ids are all
    stored, each with its own ``copy`` number. Empty input produces a store with no keys.
    """
    spark = docs_df.sparkSession
    file_system, location = files.resolve_hadoop_path(spark, folder)
    folder = file_system.makeQualified(location).toString()
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    for name in ("shards", "index"):
        files.make_folder(spark, f"{folder}/{name}")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    with workspace(spark, "tokens") as scratch:
        write_shard = partial(
            _write_shard,
            folder=folder,
            tokenizer=tokenizer,
            end_id=end_id,
            id_type=id_type,
        )
        schema = (
            "doc_id bigint, file string, place bigint, offset bigint, length bigint"
        )
        locations_df = scratch.stage(
            _partition_and_sort_by_id(docs_df, shard_bytes).mapInArrow(
                write_shard, schema
            )
        )
        shard_stats = sorted(
            locations_df.groupBy("file").agg(F.count("*"), F.sum("length")).collect()
        )
        shard_files, row_counts, token_counts = (
            zip(*shard_stats) if shard_stats else ((), (), ())
        )
        row_offsets, token_offsets = (
            list(accumulate(counts, initial=0)) for counts in (row_counts, token_counts)
        )
        entries_df = scratch.stage(
            _with_keys(locations_df, shard_files, row_offsets, token_offsets)
        )
        catalog_df = entries_df.select(
            "doc_id", "copy", "start", F.col("length").alias("n_tokens")
        )
        catalog_df.write.parquet(f"{folder}/catalog")
        index_metadata = _write_index(
            entries_df,
            folder,
            choose_partition_count(spark, sum(row_counts), keys_per_index),
        )
    store = TokenStore(
        folder, id_type, list(shard_files), token_offsets, *index_metadata
    )
    files.write_text(spark, f"{folder}/manifest.json", json.dumps(asdict(store)))
    return store


def _partition_and_sort_by_id(docs_df: DataFrame, shard_bytes: int) -> DataFrame:
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    sort_keys = ["doc_id", F.xxhash64("text")]
    num_shards = choose_partition_count(docs_df.sparkSession, total_bytes, shard_bytes)
    # Salt with the source partition id so that heavily duplicated rows spread across shards.
    salted_df = texts_df.withColumn("origin", F.spark_partition_id())
    return salted_df.repartitionByRange(
        num_shards, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: str,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one shard file and yield each document's location in it."""
    batches = rebatch_by_text_size(batches)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = BatchEncoder(tokenizer)
    file_name = f"{TaskContext.get().partitionId():09d}-{uuid4().hex}.bin"
    row_count = token_count = 0
    with _create_file(f"{folder}/shards/{file_name}") as file:
        for batch in chain([first_batch], batches):
            ids, counts = encoder.encode(batch["text"])
            file.write(np.insert(ids, counts.cumsum(), end_id).astype(id_type))
            lengths = counts + 1
            row_indices, offsets = (
                row_count + np.arange(len(batch)),
                token_count + lengths.cumsum() - lengths,
            )
            columns = [
                batch["doc_id"],
                pa.repeat(file_name, len(batch)),
                row_indices,
                offsets,
                lengths,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "file", "place", "offset", "length"]
            )
            row_count, token_count = row_count + len(batch), token_count + lengths.sum()


def _with_keys(
    locations_df: DataFrame, shard_files: tuple, row_offsets: list, token_offsets: list
) -> DataFrame:
    """Add each document's ``shard``, ``start`` and ``copy``."""
    shards_df = locations_df.sparkSession.createDataFrame(
        list(zip(shard_files, range(len(shard_files)), row_offsets, token_offsets)),
        "file string, shard int, first_row bigint, first_token bigint",
    )
    # Small enough to broadcast: one row per shard file, as in the manifest.
    global_offsets_df = locations_df.join(F.broadcast(shards_df), "file").selectExpr(
        "STRUCT(doc_id) AS id",
        "first_row + place AS row",
        "first_token + offset AS start",
        "shard",
        "offset",
        "length",
    )
    with_first_copy_df = with_group_aggregates(
        global_offsets_df, ["id"], F.min("row").alias("first_copy")
    )
    return with_first_copy_df.selectExpr(
        "id.doc_id", "row - first_copy AS copy", "start", "shard", "offset", "length"
    )


def _write_index(
    entries_df: DataFrame, folder: str, num_partitions: int
) -> tuple[list, list]:
    """Write the index files and return their names and key counts."""

    def assign_partitions(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((_index_partition(row[:2], num_partitions), *row) for row in rows)

    def write_partition(rows: pa.Table) -> pa.Table:
        keys = list(zip(rows["doc_id"].to_pylist(), rows["copy"].to_pylist()))
        bucket_hashes, fingerprints = _hash_keys(keys)
        displacements = find_displacements(bucket_hashes, fingerprints)
        slots = slot_indices(
            fingerprints,
            displacements[bucket_indices(bucket_hashes, len(keys))],
            len(keys),
        )
        entries = np.empty(len(keys), ENTRY_DTYPE)
        entries["fingerprint"][slots] = fingerprints
        for field in ("shard", "offset", "length"):
            entries[field][slots] = rows[field].to_numpy()
        partition_id = rows["part"][0].as_py()
        file_name = f"{partition_id:09d}-{uuid4().hex}.idx"
        with _create_file(f"{folder}/index/{file_name}") as file:
            file.write(displacements.tobytes() + entries.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [file_name], "keys": [len(keys)]}
        )

    partitioned_df = map_rows(
        entries_df.select("doc_id", "copy", "shard", "offset", "length"),
        assign_partitions,
        f"part int, {_KEY_SCHEMA}, shard int, offset bigint, length bigint",
    )
    index_files_df = partitioned_df.groupBy("part").applyInArrow(
        write_partition, "part long, file string, keys long"
    )
    file_names = [None] * num_partitions
    key_counts = [0] * num_partitions
    for partition_id, file_name, num_keys in index_files_df.collect():
        file_names[partition_id], key_counts[partition_id] = file_name, num_keys
    return file_names, key_counts


def _hash(key: Key, seed: int) -> int:
    return xxh3_64_intdigest(f"{key[0]}/{key[1]}".encode(), seed)


def _index_partition(key: Key, num_partitions: int) -> int:
    return _hash(key, _PART_SEED) % num_partitions


def _hash_keys(keys: list[Key]) -> np.ndarray:
    seeds = (_BUCKET_SEED, _FINGERPRINT_SEED)
    return np.array([[_hash(key, seed) for key in keys] for seed in seeds], np.uint64)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a path for PyArrow, which expects percent-encoded URIs while Spark paths are literal."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _open_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def _create_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    return file_system.open_output_stream(location)


def _read_items(
    file: pa.NativeFile, dtype: np.dtype, indices: np.ndarray, base_offset: int
) -> np.ndarray:
    """Read ``indices`` from the array starting at byte ``base_offset``, one read per item."""
    offsets = (base_offset + indices * dtype.itemsize).tolist()
    return np.frombuffer(
        b"".join(file.read_at(dtype.itemsize, offset) for offset in offsets), dtype
    )


def _read_ids(
    file: pa.NativeFile, id_type: str, offset: int, length: int
) -> np.ndarray:
    itemsize = np.dtype(id_type).itemsize
    return np.frombuffer(file.read_at(length * itemsize, offset * itemsize), id_type)
