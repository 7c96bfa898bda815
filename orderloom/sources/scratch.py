"""Intermediate tables in the cluster's shared checkpoint directory.

A staged table truncates lineage and survives executor loss. Storing it as Parquet also provides
size statistics for join planning and enables column pruning downstream.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from orderloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For tables that consist mostly of IDs or digits, which Parquet's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local sessions may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def build_parquet_writer(
    rows: DataFrame, codec: str | None = HIGH_COMPRESSION_CODEC
) -> DataFrameWriter:
    """Build a writer with ``codec`` or the session default. Higher zstd levels don't help IDs."""
    if codec is None:
        return rows.write
    return rows.write.option("compression", codec).option(
        "parquet.compression.codec.zstd.level", 1
    )


def materialize(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and read them back."""
    build_parquet_writer(rows, codec).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """A temporary directory under the shared checkpoint directory.

    It is deleted when its ``with`` block exits, or otherwise when the application ends. Its tables
    are compressed with ``codec``, which defaults to the session's codec.
    """

    def __init__(
        self, spark: SparkSession, label: str = "stage", codec: str | None = None
    ):
        self._codec = codec
        self.folder = f"{get_checkpoint_dir(spark)}/{label}-{uuid4().hex}"
        self._file_system, self._location = files.resolve_hadoop_path(
            spark, self.folder
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self.folder}/{name}"

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table in the scratch directory."""
        return materialize(rows, self.path(uuid4().hex), self._codec)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def stage(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a table that is deleted when the application ends."""
    return Scratch(rows.sparkSession, codec=codec).stage(rows)
