"""Enrichment from market and weather providers instead of stored archives."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.market_fetch import land_series
from orderloom.jobs.weather_fetch import (
    CACHE_KEY,
    WeatherFetcher,
    fetch_and_cache,
    weather_cache,
)
from orderloom.plans.enrichment import CloseRule, enrich
from orderloom.plans.market import LOOK_BACK_DAYS, with_latest_close
from orderloom.plans.weather import LOCATION_COLUMNS, get_required_weather_days
from orderloom.plans.weather_replies import failure_cause
from orderloom.quality import QualityError
from orderloom.schemas import LATITUDE, LONGITUDE
from orderloom.sources import files
from orderloom.sources.market_providers import MarketProvider
from orderloom.sources.scratch import materialize

MAX_FAILURE_RATE = 0.5

log = logging.getLogger(__name__)


class MarketOutageError(QualityError):
    """Raised when no closing prices are received, which would drop every row."""


class WeatherOutageError(QualityError):
    """Raised when weather request failures exceed the threshold and would drop too many rows."""


@dataclass(frozen=True)
class FetchReport:
    """Counts of a run's weather requests, failed requests and lookups affected by failures."""

    requests: int = 0
    failed_requests: int = 0
    lost_lookups: int = 0


def enrich_from_providers(
    deliveries: DataFrame,
    market: MarketProvider,
    weather: WeatherFetcher,
    folder: str,
    with_close: CloseRule = with_latest_close,
    max_failed_share: float = MAX_FAILURE_RATE,
    on_report: Callable[[FetchReport], None] | None = None,
) -> DataFrame:
    """Enrich deliveries using one market request and at most one weather request per zip code.

    ``deliveries`` is scanned several times, so pass a materialized table. Fetched data is stored
    in ``folder``, and later runs request only uncached weather. Each run also logs a
    ``failures`` table there, whose counts are logged and passed to ``on_report``.

    Raises:
        MarketOutageError: the market request fails or returns no prices. No weather is fetched.
        WeatherOutageError: requests fail for more than ``max_failed_share`` of required locations.
            The total includes cached ones, so a few persistent failures do not fail a warm-cache run.
    """
    log_path = f"{folder}/log/{uuid4().hex}"
    closes_df = _land_closes(deliveries, market, f"{folder}/market_closes", log_path)
    cache = weather_cache(deliveries.sparkSession, f"{folder}/weather_cache")
    cache_misses_df = get_required_weather_days(deliveries).join(
        cache.read(), CACHE_KEY, "left_anti"
    )
    report = _build_fetch_report(
        fetch_and_cache(cache, cache_misses_df, weather, log_path),
        f"{log_path}/failures",
    )
    if on_report:
        on_report(report)
    location_count = deliveries.select("zip").distinct().count()
    if report.failed_requests > max_failed_share * location_count:
        raise WeatherOutageError(
            f"no weather for {report.failed_requests} of {location_count} locations"
        )
    weather_df = cache.read().withColumnsRenamed(
        {"latitude": LATITUDE, "longitude": LONGITUDE}
    )
    return enrich(
        deliveries, closes_df, weather_df, with_close, ["zip", LATITUDE, LONGITUDE]
    )


def _land_closes(
    deliveries: DataFrame, market: MarketProvider, path: str, log_path: str
) -> DataFrame:
    def fetch_closes(start: date, end: date) -> DataFrame:
        try:
            return market(start, end)
        except Exception as error:
            message = f"the market request from {start} until {end} failed: {error!r}"
            files.write_text(
                deliveries.sparkSession, f"{log_path}/market_failure.txt", message
            )
            raise MarketOutageError(message) from error

    closes_df = land_series(deliveries, fetch_closes, path, LOOK_BACK_DAYS)
    if closes_df.dropna().isEmpty() and not deliveries.isEmpty():
        raise MarketOutageError(
            "the market provider returned no closes for the purchase dates"
        )
    return closes_df


def _build_fetch_report(responses_df: DataFrame, failures_path: str) -> FetchReport:
    request_cols = (*LOCATION_COLUMNS, "start_date", "end_date", "lookups", "attempt")
    classified_df = responses_df.select(
        *request_cols, failure_cause("verdict").alias("error")
    )
    failures_df = materialize(classified_df.filter("error IS NOT NULL"), failures_path)
    failed_requests, failed_lookups = failures_df.agg(
        F.count("*"), F.sum("lookups")
    ).first()
    report = FetchReport(responses_df.count(), failed_requests, failed_lookups or 0)
    log.log(
        logging.WARNING if failed_requests else logging.INFO,
        "%s; see %s",
        report,
        failures_path,
    )
    return report
