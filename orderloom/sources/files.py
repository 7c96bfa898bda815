"""Directory and marker file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.partial"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
