"""Tests for fetching from providers, using stub services with synthetic data and no network."""

import io
import sys
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pandas as pd
import pytest

from orderloom.jobs import weather_fetch
from orderloom.jobs.market_fetch import land_series
from orderloom.jobs.provider_enrichment import enrich_from_providers
from orderloom.operators.frames import empty_frame
from orderloom.plans.flow import OrderFlow
from orderloom.plans.weather_replies import parse_replies
from orderloom.quality import QualityError
from orderloom.schemas import GEOLOCATION, MARKET_CLOSES, TEMPERATURE, WEATHER_REPLIES
from orderloom.sources import weather_providers
from orderloom.sources.market_providers import ArchiveMarketProvider, LiveMarketProvider
from orderloom.sources.scratch import stage
from orderloom.sources.tables import Tables
from orderloom.sources.weather_providers import (
    ArchiveWeatherProvider,
    LiveWeatherProvider,
)
from tests.awkward import (
    BODIES,
    VALID_BODY,
    make_daily_body,
    item,
    with_row_numbers,
    order,
    point,
    reply,
    write_sample_dataset,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

REQUIRED_DAYS_SCHEMA = {
    "zip": "string",
    "latitude": "double",
    "longitude": "double",
    "weather_date": "date",
    "lookups": "bigint",
}
MONDAY = date(2018, 1, 1)
TUESDAY = date(2018, 1, 2)
FRIDAY = date(2018, 1, 5)


def make_flaky_provider(call_log: Path) -> LiveWeatherProvider:
    """Build a provider that fails the first N calls for latitude N and logs each call to a file."""
    body = make_daily_body(
        ["2018-01-01", "2018-01-02", "2018-01-03"], [21.5, None, 9], [0, 3.5, 9]
    )
    call_log.mkdir()

    def fake_get(url: str, timeout: float) -> tuple[int, str]:
        latitude = dict(parse_qsl(urlsplit(url).query))["latitude"]
        previous_attempts = len(list(call_log.glob(f"{latitude}_*")))
        (call_log / f"{latitude}_{uuid4().hex}").write_text(f"{url}&timeout={timeout}")
        if previous_attempts >= float(latitude):
            return 200, body
        if previous_attempts == 0:
            raise TimeoutError
        return 503, body

    return LiveWeatherProvider(max_concurrent=2, get=fake_get)


def read_logged_calls(call_log: Path) -> list[dict[str, str]]:
    return [
        dict(parse_qsl(urlsplit(path.read_text()).query)) for path in call_log.iterdir()
    ]


def test_requests_are_coalesced_retried_and_not_resent(spark, tmp_path, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(
        weather_fetch, "time", SimpleNamespace(sleep=retry_delays.append)
    )
    days = [("quick", 0.0, 5.0, day, 1) for day in (MONDAY, TUESDAY, FRIDAY)]
    days += [("slow", 2.0, 5.0, MONDAY, 1), ("down", 3.0, 5.0, MONDAY, 1)]
    fetcher = weather_fetch.WeatherFetcher(make_flaky_provider(tmp_path / "calls"))
    result_df = fetcher.fetch(
        make_df(spark, REQUIRED_DAYS_SCHEMA, days), f"{tmp_path}/log"
    )
    for _ in range(2):
        assert collect_sorted_rows(result_df) == [
            ("down", MONDAY, "failed", 3, None, None),
            ("quick", MONDAY, "ok", 1, 21.5, 0.0),
            ("quick", TUESDAY, "ok", 1, None, 3.5),
            ("quick", FRIDAY, "no_day", 1, None, None),
            ("slow", MONDAY, "ok", 3, 21.5, 0.0),
        ]
    calls = read_logged_calls(tmp_path / "calls")
    assert Counter(call["latitude"] for call in calls) == {"0.0": 1, "2.0": 3, "3.0": 3}
    assert retry_delays == [5, 5]
    assert {
        "latitude": "0.0",
        "longitude": "5.0",
        "start_date": "2018-01-01",
        "end_date": "2018-01-05",
        "daily": "temperature_2m_mean,precipitation_sum",
        "timezone": "America/Sao_Paulo",
        "timeout": "15",
    } in calls


def test_live_weather_provider_limits_partitions_to_max_concurrent(spark):
    requests_df = spark.range(250, numPartitions=8).selectExpr(
        "id / 10 AS latitude", "0D AS longitude", "DATE '2018-01-01' AS start_date"
    )
    provider = LiveWeatherProvider(
        max_concurrent=3, get=lambda url, timeout: (200, "{}")
    )
    replies_df = provider(requests_df.selectExpr("*", "start_date AS end_date"), 1)
    partition_sizes = Counter(
        pid for (pid,) in replies_df.selectExpr("SPARK_PARTITION_ID()").collect()
    )
    assert (len(partition_sizes), partition_sizes.total()) == (3, 250)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(weather_providers, "urlopen", raise_http_error)
    assert weather_providers.http_get("https://weather.invalid", 1) == (
        429,
        "slow down",
    )


def test_cache_refresh_skips_requests_for_cached_days(spark, tmp_path):
    cache = weather_fetch.weather_cache(spark, f"{tmp_path}/cache")
    fetcher = weather_fetch.WeatherFetcher(make_flaky_provider(tmp_path / "calls"))
    days = [
        ("whole", 0.0, 5.0, TUESDAY, 1),
        *[("gap", -1.0, 5.0, d, 1) for d in (MONDAY, FRIDAY)],
    ]
    required_days_df = make_df(spark, REQUIRED_DAYS_SCHEMA, days)
    weather_fetch.refresh_cache(cache, required_days_df, fetcher, f"{tmp_path}/first")
    report_df = weather_fetch.refresh_cache(
        cache, required_days_df, fetcher, f"{tmp_path}/second"
    )
    assert collect_sorted_rows(report_df) == [
        ("gap", 2, 1, 1, 0, FRIDAY, FRIDAY),
        ("whole", 1, 1, 0, 0, None, None),
    ]
    assert Counter(
        call["latitude"] for call in read_logged_calls(tmp_path / "calls")
    ) == {"0.0": 1, "-1.0": 2}
    assert cache.read().count() == 2


def test_parse_replies_classifies_bodies(spark):
    expected = [
        (body, verdict) for verdict, bodies in BODIES.items() for body in bodies
    ]
    bodies_df = make_df(spark, {"reply_body": "string"}, expected)
    assert_same_rows(parse_replies(bodies_df).select("reply_body", "verdict"), expected)


def test_malformed_final_replies_are_written_to_rejects(spark, tmp_path):
    attempts = [
        reply(1, "{"),
        reply(2, "busy", status=500),
        reply(2, VALID_BODY, attempt=2),
    ]
    days_df = weather_fetch.extract_logged_days(
        make_df(spark, WEATHER_REPLIES, attempts), str(tmp_path)
    )
    assert collect_sorted_rows(days_df.select("request_id", "day_index")) == [
        (2, 0),
        (2, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, 1.5, -70.5, "{")
    ]


def test_live_market_provider_fetches_purchase_date_range_once(
    spark, tmp_path, monkeypatch
):
    calls = []

    def fake_ticker(symbol: str) -> SimpleNamespace:
        def fake_history(start: date, end: date) -> pd.DataFrame:
            calls.append((symbol, start, end))
            days = pd.DatetimeIndex([MONDAY, TUESDAY], tz="America/New_York")
            return pd.DataFrame({"Close": [2600.5, float("nan")]}, days)

        return SimpleNamespace(history=fake_history)

    monkeypatch.setitem(sys.modules, "yfinance", SimpleNamespace(Ticker=fake_ticker))
    purchases_df = make_df(
        spark, {"purchase_date": "date"}, zip([FRIDAY, MONDAY, FRIDAY])
    )
    closes_df = land_series(purchases_df, LiveMarketProvider(spark), str(tmp_path))
    assert collect_sorted_rows(closes_df) == [(MONDAY, 2600.5), (TUESDAY, None)]
    assert calls == [("^GSPC", MONDAY, date(2018, 1, 6))]


def test_empty_market_series_fails_before_fetching_weather(spark, tiny_dir, tmp_path):
    deliveries_df = OrderFlow.read(spark, tiny_dir).deliveries
    market_provider = ArchiveMarketProvider(empty_frame(spark, MARKET_CLOSES))
    fetcher = weather_fetch.WeatherFetcher(make_flaky_provider(tmp_path / "calls"))
    with pytest.raises(QualityError, match="no closes"):
        enrich_from_providers(
            deliveries_df, market_provider, fetcher, f"{tmp_path}/work"
        )
    assert read_logged_calls(tmp_path / "calls") == []


def test_weather_is_refetched_only_when_centroid_changes(spark, tmp_path):
    tables = Tables(
        spark, write_sample_dataset(tmp_path / "data", [order("a")], [item("a")])
    )
    market_provider = ArchiveMarketProvider(tables["market_closes"])
    fetcher = weather_fetch.WeatherFetcher(
        ArchiveWeatherProvider(tables["weather_days"])
    )
    reports, temperatures = [], []
    for latitude in (1.5, 2.5, 2.5):
        points_df = make_df(
            spark, GEOLOCATION, with_row_numbers([point("A", latitude, -70.5)])
        )
        deliveries_df = stage(
            OrderFlow(tables.replacing(raw_geolocation=points_df)).deliveries
        )
        enriched_df = enrich_from_providers(
            deliveries_df,
            market_provider,
            fetcher,
            f"{tmp_path}/work",
            on_report=reports.append,
        )
        temperatures += collect_sorted_rows(enriched_df.select(TEMPERATURE))
    assert temperatures == [(25.0,), (20.0,), (20.0,)]
    assert [report.requests for report in reports] == [1, 1, 0]


def test_market_fetch_handles_min_and_max_purchase_dates(spark, tmp_path):
    purchases_df = make_df(spark, {"purchase_date": "date"}, zip([date.min, date.max]))
    market_provider = ArchiveMarketProvider(
        make_df(spark, MARKET_CLOSES, [(MONDAY, 2600.0)])
    )
    assert collect_sorted_rows(
        land_series(purchases_df, market_provider, str(tmp_path), 90)
    ) == [(MONDAY, 2600.0)]
