"""Model persistence, so that a model trained in one run can be reused in later runs.

Data that grows with the corpus is stored in Parquet tables, and bounded-size fields in
``model.json``. That file is written last, so a partially written model cannot be loaded.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import files


def write_model(
    spark: SparkSession, folder: str, fields: dict, **tables: DataFrame
) -> None:
    """Write ``fields`` and ``tables`` to a new or empty folder, serializing arrays as lists."""
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    model_json = json.dumps(
        {"tables": list(tables), **fields}, default=lambda array: array.tolist()
    )
    files.write_text(spark, f"{folder}/model.json", model_json)


def read_model(spark: SparkSession, folder: str) -> dict:
    """Read a saved model's fields and tables into a dict keyed by name."""
    fields = json.loads(files.read_text(spark, f"{folder}/model.json"))
    tables = {
        name: spark.read.parquet(f"{folder}/{name}") for name in fields.pop("tables")
    }
    return fields | tables
