"""Incremental updates to the zip dimension and weather cache. Input may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import month_of
from orderloom.operators.dedup import keep_first
from orderloom.plans.places import compute_zip_centroids
from orderloom.plans.weather_replies import (
    parse_replies,
    is_successful_attempt,
    explode_daily_readings,
)
from orderloom.schemas import POINT_ZIP, WEATHER_REPLIES
from orderloom.sources.partitioned import PartitionLayout, PartitionedTable
from orderloom.streaming.runs import for_each_batch
from orderloom.streaming.sinks import BatchLog, upsert_stream

WEATHER_CACHE_SCHEMA = {
    "latitude": "double",
    "longitude": "double",
    "weather_date": "date",
    "mean_temp": "double",
    "precipitation": "double",
    "request_id": "bigint",
}
_PROVENANCE_SCHEMA = {"logged_at": "timestamp", "attempt": "int", "day_index": "int"}


def _leading_digit(zip_code: Column) -> Column:
    return F.coalesce(F.regexp_substr(zip_code, F.lit("^[0-9]")), F.lit("other"))


def keep_centroids(points: DataFrame, path: str, checkpoint: str) -> PartitionedTable:
    """Upsert each zip code's centroid, first city, first known state and point count."""
    layout = PartitionLayout("zip_region", POINT_ZIP, _leading_digit)
    return upsert_stream(
        compute_zip_centroids(points), [POINT_ZIP], path, layout, checkpoint
    )


def keep_weather_cache(
    replies: DataFrame, path: str, checkpoint: str
) -> PartitionedTable:
    """Upsert the latest weather per location and day; malformed replies go to ``<path>_rejects``.

    The cache stores provenance columns so that a late-arriving reply cannot overwrite a newer one.
    """
    spark = replies.sparkSession
    layout = PartitionLayout("weather_month", "weather_date", month_of)
    cache = PartitionedTable(
        spark, path, {**WEATHER_CACHE_SCHEMA, **_PROVENANCE_SCHEMA}, layout
    )
    rejects = BatchLog(spark, f"{path}_rejects", WEATHER_REPLIES)
    is_malformed = F.col("verdict") == "malformed"

    def merge_latest_readings(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        latest_first = map(F.desc, ("logged_at", "request_id", "attempt", "day_index"))
        keys = ["latitude", "longitude", "weather_date"]
        return keep_first(existing_df.unionByName(new_df), keys, *latest_first)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        rejects.write(batch_df.filter(is_malformed), batch_no)
        readings_df = explode_daily_readings(
            batch_df, "latitude", "longitude", "request_id", "logged_at", "attempt"
        )
        cache.merge(readings_df, merge_latest_readings)

    body_if_malformed = F.when(is_malformed, F.col("reply_body"))
    parsed_df = parse_replies(replies.filter(is_successful_attempt())).withColumn(
        "reply_body", body_if_malformed
    )
    for_each_batch(parsed_df, checkpoint, process_batch)
    return cache
