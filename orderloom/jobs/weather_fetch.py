"""Fetch delivery weather with retries and cache it between runs."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import year_of
from orderloom.operators.frames import union_all
from orderloom.plans.weather import LOCATION_COLUMNS, plan_requests
from orderloom.plans.weather_replies import (
    MAX_ATTEMPTS,
    resolve_request_outcomes,
    parse_replies,
    is_successful_attempt,
    explode_daily_readings,
)
from orderloom.sources.partitioned import PartitionLayout, PartitionedTable
from orderloom.sources.scratch import HIGH_COMPRESSION_CODEC, stage, materialize
from orderloom.sources.weather_providers import WeatherProvider

# The key includes the requested coordinates, so a zip whose centroid changes is a cache miss.
CACHE_KEY = [*LOCATION_COLUMNS, "weather_date"]
CACHE_SCHEMA = {
    "zip": "string",
    "latitude": "double",
    "longitude": "double",
    "weather_date": "date",
    "mean_temp": "double",
    "precipitation": "double",
}


@dataclass(frozen=True)
class WeatherFetcher:
    """Sends batches of requests to a provider, trying each request up to ``attempts`` times."""

    provider: WeatherProvider
    attempts: int = MAX_ATTEMPTS
    timeout_seconds: float = 15
    pause_seconds: float = 5

    def send(self, requests_df: DataFrame, log_path: str) -> DataFrame:
        """Send requests with retries and return each with its last ``attempt`` and response.

        An attempt is one Spark job over all pending requests, so the retry delay applies per
        attempt rather than per failure. Every attempt is materialized under ``log_path`` before
        use, so reading the result or losing an executor later does not resend requests.
        """
        successful_dfs = []
        pending_df = requests_df
        for attempt in range(1, self.attempts + 1):
            responses_df = self.provider(pending_df, self.timeout_seconds).withColumns(
                {"attempt": F.lit(attempt), "logged_at": F.current_timestamp()}
            )
            responses_df = materialize(
                responses_df, f"{log_path}/attempt_{attempt}", HIGH_COMPRESSION_CODEC
            )
            pending_df = responses_df.filter(~is_successful_attempt()).select(
                *requests_df.columns
            )
            if attempt == self.attempts or pending_df.isEmpty():
                return union_all([*successful_dfs, responses_df])
            successful_dfs.append(responses_df.filter(is_successful_attempt()))
            time.sleep(self.pause_seconds)
        raise ValueError("a request needs at least one attempt")

    def ask(self, required_days_df: DataFrame, log_path: str) -> DataFrame:
        """Send one request per location in ``required_days_df`` and parse its last response."""
        requests_df = materialize(
            plan_requests(required_days_df), f"{log_path}/requests"
        )
        return parse_replies(self.send(requests_df, log_path))

    def fetch(self, required_days_df: DataFrame, log_path: str) -> DataFrame:
        """Fetch the weather for each zip and day from ``get_required_weather_days``."""
        return resolve_requested_days(self.ask(required_days_df, log_path)).drop(
            "latitude", "longitude"
        )


def resolve_requested_days(responses_df: DataFrame) -> DataFrame:
    """Return one row per request and requested day, discarding other days in the responses.

    ``status`` is 'failed' if no attempt succeeded, 'no_day' if the response has no data for the
    day, and 'ok' otherwise.
    """
    day_index_sql = "IF(verdict = 'ok' AND answered, INT(ARRAY_POSITION(dates, weather_date)), 0) - 1"
    return (
        responses_df.withColumn("answered", is_successful_attempt())
        .withColumn("weather_date", F.explode("wanted_dates"))
        .withColumn("place", F.expr(day_index_sql))
        .selectExpr(
            *CACHE_KEY,
            "IF(NOT answered, 'failed', IF(place < 0, 'no_day', 'ok')) AS status",
            "attempt AS attempts",
            "GET(temperatures, place) AS mean_temp",
            "GET(precipitations, place) AS precipitation",
        )
    )


def weather_cache(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the weather cache table, which has one row per location and day."""
    layout = PartitionLayout("weather_year", "weather_date", year_of, ("weather_date",))
    return PartitionedTable(spark, path, CACHE_SCHEMA, layout)


def fetch_and_cache(
    cache: PartitionedTable,
    missing_days_df: DataFrame,
    fetcher: WeatherFetcher,
    log_path: str,
) -> DataFrame:
    """Request the missing days, cache those fetched successfully, and return the responses."""
    responses_df = fetcher.ask(missing_days_df, log_path)
    cache.append(resolve_requested_days(responses_df).filter("status = 'ok'"))
    return responses_df


def refresh_cache(
    cache: PartitionedTable,
    required_days_df: DataFrame,
    fetcher: WeatherFetcher,
    log_path: str,
) -> DataFrame:
    """Fetch the required days that are not cached and return cache statistics per zip.

    Days the provider does not return stay uncached and are requested again on the next run.
    """

    def with_cache_flag(df: DataFrame, flag_col: str) -> DataFrame:
        cached_df = cache.read().select(*CACHE_KEY, F.lit(True).alias(flag_col))
        return df.join(cached_df, CACHE_KEY, "left").fillna(False, [flag_col])

    days_df = stage(with_cache_flag(required_days_df, "was_cached"))
    fetch_and_cache(cache, days_df.filter("NOT was_cached"), fetcher, log_path)
    return (
        with_cache_flag(days_df, "is_cached")
        .groupBy("zip")
        .agg(
            F.expr("COUNT(*) AS wanted_days"),
            F.expr("COUNT_IF(was_cached) AS cached_days"),
            F.expr("COUNT_IF(NOT was_cached) AS asked_days"),
            F.expr("COUNT_IF(is_cached AND NOT was_cached) AS added_days"),
            F.expr("MIN(weather_date) FILTER (WHERE NOT was_cached) AS start_date"),
            F.expr("MAX(weather_date) FILTER (WHERE NOT was_cached) AS end_date"),
        )
    )


def extract_logged_days(log: DataFrame, rejects_path: str) -> DataFrame:
    """Extract daily readings from each request's effective response; quarantine malformed ones."""
    is_malformed = F.col("outcome") == "malformed"
    body_if_malformed = F.when(is_malformed, F.col("reply_body"))
    requests_df = stage(
        resolve_request_outcomes(log).withColumn("reply_body", body_if_malformed)
    )
    request_cols = ("request_id", "latitude", "longitude")
    materialize(
        requests_df.filter(is_malformed).select(*request_cols, "reply_body"),
        rejects_path,
    )
    return explode_daily_readings(requests_df, *request_cols)
