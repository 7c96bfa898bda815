"""Report on failures in the weather request log and the data gaps they leave."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import date_in_zone
from orderloom.operators.joins import lookup_join
from orderloom.plans.weather_replies import (
    MAX_ATTEMPTS,
    resolve_request_outcomes,
    failure_cause,
    is_successful_attempt,
    explode_daily_readings,
)
from orderloom.sources.scratch import Scratch, stage

_REPORT_KEY = ["logged_date", "cause"]
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_REQUEST_COLUMNS = [*_COORDINATE_COLUMNS, "start_date", "end_date"]


def summarize_failures_by_day(log: DataFrame, dead_letter_path: str) -> DataFrame:
    """Count failed attempts and recovered and unrecovered requests by UTC day and cause.

    ``unfilled_days`` counts the location-days of unrecovered requests that no valid response
    covers. Those requests are written to ``dead_letter_path`` with their last cause, for replay.
    """
    with Scratch(log.sparkSession, "failures") as scratch:
        requests_df = scratch.stage(resolve_request_outcomes(log).drop("reply_body"))
        attempts_df = scratch.stage(_get_effective_attempts(log, requests_df))
        unrecovered_df = attempts_df.filter("outcome != 'ok'")
        last_attempt = F.max_by(
            F.struct(*_REQUEST_COLUMNS, F.col("cause").alias("last_cause")), "attempt"
        )
        dead_letter_df = unrecovered_df.groupBy("request_id").agg(
            last_attempt.alias("last")
        )
        dead_letter_df.select("request_id", "last.*").write.mode("overwrite").parquet(
            dead_letter_path
        )

        attempt_counts_df = attempts_df.groupBy(
            *_REPORT_KEY, "request_id", "outcome"
        ).count()
        summary_df = attempt_counts_df.groupBy(*_REPORT_KEY).agg(
            F.sum("count").alias("failed_attempts"),
            F.sum(F.sum("count"))
            .over(Window.partitionBy("logged_date"))
            .alias("day_attempts"),
            F.expr("COUNT_IF(outcome = 'ok') AS recovered_requests"),
            F.expr("COUNT_IF(outcome != 'ok') AS lost_requests"),
        )
        fetched_df = (
            explode_daily_readings(requests_df, *_COORDINATE_COLUMNS)
            .select(*_COORDINATE_COLUMNS, "weather_date")
            .distinct()
        )
        report_df = summary_df.filter("cause IS NOT NULL").join(
            _count_unfilled_days(unrecovered_df, fetched_df), _REPORT_KEY, "left"
        )
        return stage(report_df.fillna(0, ["unfilled_days"]))


def _get_effective_attempts(log: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each request's allowed attempts up to its first success, with any failure ``cause``."""
    allowed_df = (
        log.filter(F.col("attempt").between(1, MAX_ATTEMPTS))
        .drop("reply_body")
        .distinct()
    )
    attempt_cutoff = F.when(is_successful_attempt(), F.col("attempt")).otherwise(
        MAX_ATTEMPTS
    )
    return (
        allowed_df.withColumn(
            "last_no", F.min(attempt_cutoff).over(Window.partitionBy("request_id"))
        )
        .filter("attempt <= last_no")
        .join(requests_df.select("request_id", "outcome"), "request_id")
        .withColumns(
            {
                "logged_date": date_in_zone("logged_at"),
                "cause": failure_cause("outcome"),
            }
        )
    )


def _count_unfilled_days(unrecovered_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Count missing days using disjoint date ranges, so cost is independent of range length."""
    ranges_df = unrecovered_df.groupBy(
        *_REPORT_KEY, *_COORDINATE_COLUMNS, F.unix_date("start_date").alias("first")
    ).agg(F.max(F.unix_date("end_date")).cast("bigint").alias("last"))
    window = Window.partitionBy(*_REPORT_KEY, *_COORDINATE_COLUMNS).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    disjoint_df = ranges_df.withColumn(
        "first", F.greatest("first", prev_max_end + 1)
    ).filter("first <= last")
    is_in_range = F.unix_date("weather_date").between(F.col("first"), F.col("last"))
    return (
        lookup_join(disjoint_df, fetched_df, _COORDINATE_COLUMNS, "left")
        .groupBy(*disjoint_df.columns)
        .agg(F.count_if(is_in_range).alias("filled"))
        .groupBy(*_REPORT_KEY)
        .agg(F.expr("SUM(last - first + 1 - filled) AS unfilled_days"))
    )
