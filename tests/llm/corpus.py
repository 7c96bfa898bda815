"""Small test corpora. All text, IDs and vectors are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "copies",
    "copy",
    "run",
    "rank",
    "node",
    "score",
    "cut",
    "a.b",
]

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def _make_df(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[Sequence]
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (ID, text, optional source) rows, adding ``CONFLICTING_COLUMNS``."""
    return _make_df(spark, _DOCUMENTS_SCHEMA, rows)


def make_embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (ID, vector, optional label) rows, adding ``CONFLICTING_COLUMNS``."""
    return _make_df(spark, _VECTORS_SCHEMA, rows)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text from other seeds."""
    rng = random.Random(seed)
    syllables = ["an", "be", "ço", "du", "el", "fi", "go", "hü", "is", "jo", "ka", "le"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "Twice\x0bTHE same row É", "b"),
    (4, "Twice\x0bTHE same row É", "b"),
    (4, "another text under that id", None),
    (None, "no id at all \N{PACKAGE}\0", "b"),
    (-(2**63), make_random_text(0, 70_000), "c"),
]

EDGE_CASE_VECTORS = [
    (9001, None, 0),
    (9002, [], 0),
    (9003, [0.0] * 16, 0),
    (9004, [1.0] * 15 + [None], 0),
    (9005, [1.0] * 15 + [float("nan")], 0),
    (9006, [1.0] * 15 + [float("-inf")], 0),
    (9007, [1.0] * 3, 0),
    (None, [1.0] * 16, 0),
]
