"""Deterministic sampling of orders and all the rows they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join, salted_join
from orderloom.schemas import CUSTOMER_ZIP, POINT_ZIP, RAW_INPUTS, ROW_NO
from orderloom.session import map_concurrently
from orderloom.sources.tables import Tables

# Each chain starts with a table sampled by order id. Every later table is filtered to the keys
# referenced by the previous one. Entries are (table, join key, foreign key in the previous table).
_FOREIGN_KEY_CHAINS = {
    "raw_orders": [
        ("raw_customers", "customer_id", "customer_id"),
        ("raw_geolocation", POINT_ZIP, CUSTOMER_ZIP),
    ],
    "raw_order_items": [("raw_sellers", "seller_id", "seller_id")],
}


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate matching about ``fraction`` of order ids, based only on id and seed."""
    normalized_hash = F.xxhash64(F.lit(seed), "order_id") / 2.0**64 + 0.5
    return F.isnotnull("order_id") & (normalized_hash <= fraction)


def _filter_by_keys(
    df: DataFrame, distinct_keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Filter by key. Only tables without row numbers can have exact duplicates and need salting."""
    if ROW_NO in df.columns:
        return lookup_join(df, distinct_keys_df, join_key, "left_semi")
    return salted_join(distinct_keys_df, df, join_key)


def write_sample(
    tables: Tables, folder: str, fraction: float = 0.05, seed: int = 0
) -> Tables:
    """Write the sampled orders' raw rows, including invalid ones, to a new data directory."""

    def write_table(table_name: str, df: DataFrame) -> None:
        df.select(*RAW_INPUTS[table_name]).write.parquet(
            f"{folder}/{table_name}.parquet"
        )

    def write_chain(previous_table: str) -> None:
        write_table(
            previous_table, tables[previous_table].filter(is_sampled(fraction, seed))
        )
        for table_name, join_key, foreign_key in _FOREIGN_KEY_CHAINS[previous_table]:
            keys_df = (
                sample_tables[previous_table]
                .select(F.col(foreign_key).alias(join_key))
                .distinct()
            )
            write_table(
                table_name, _filter_by_keys(tables[table_name], keys_df, join_key)
            )
            previous_table = table_name

    sample_tables = Tables(tables.spark, folder)
    map_concurrently(tables.spark, write_chain, _FOREIGN_KEY_CHAINS)
    return sample_tables


def count_rows_per_order(sample_tables: Tables) -> DataFrame:
    """Count each order's related rows in each of the five tables."""
    orders_df, items_df, customers_df = (
        sample_tables[name]
        for name in ("raw_orders", "raw_order_items", "raw_customers")
    )

    def count_related_rows(
        source_df: DataFrame, related_df: DataFrame, join_key: str
    ) -> DataFrame:
        order_keys_df = source_df.select("order_id", join_key).distinct()
        return lookup_join(
            order_keys_df, related_df.groupBy(join_key).count(), join_key
        )

    addresses_df = customers_df.selectExpr(
        "customer_id", f"{CUSTOMER_ZIP} AS {POINT_ZIP}"
    ).distinct()
    order_zips_df = (
        orders_df.select("order_id", "customer_id")
        .distinct()
        .join(addresses_df, "customer_id")
    )
    counts = {
        "order_rows": orders_df.withColumn("count", F.lit(1)),
        "item_rows": items_df.withColumn("count", F.lit(1)),
        "customer_rows": count_related_rows(orders_df, customers_df, "customer_id"),
        "seller_rows": count_related_rows(
            items_df, sample_tables["raw_sellers"], "seller_id"
        ),
        "point_rows": count_related_rows(
            order_zips_df, sample_tables["raw_geolocation"], POINT_ZIP
        ),
    }
    labelled_df = union_all(
        df.select("order_id", F.lit(name).alias("kind"), "count")
        for name, df in counts.items()
    )
    sum_exprs = [
        F.expr(f"SUM(IF(kind = '{name}', count, 0)) AS {name}") for name in counts
    ]
    return labelled_df.groupBy("order_id").agg(*sum_exprs).filter("order_rows > 0")
