"""The marketplace's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import utc_midnight
from orderloom.schemas import LANDED_AT, TABLES, to_ddl


@dataclass(frozen=True)
class Tables:
    """Input tables by name, supplied as DataFrames or read from ``<folder>/<name>.parquet``.

    Reads use the declared schema instead of schema inference, so extra columns are ignored.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides or self.folder is None:
            return self.overrides[name]
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def replacing(self, **tables: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(self, overrides={**self.overrides, **tables})

    def landed_before(self, cutoff_date: date) -> "Tables":
        """Return a copy with only the orders and items that landed before a UTC date."""
        is_before_cutoff = F.col(LANDED_AT) < utc_midnight(cutoff_date)
        return self.replacing(
            raw_orders=self["raw_orders"].filter(is_before_cutoff),
            raw_order_items=self["raw_order_items"].filter(is_before_cutoff),
        )
