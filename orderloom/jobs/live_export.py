"""Config-driven CSV-to-CSV export using external providers that may fail."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.clock import LOCAL_ZONE
from orderloom.jobs.csv_export import export_from_csv
from orderloom.jobs.provider_enrichment import (
    MAX_FAILURE_RATE,
    FetchReport,
    MarketOutageError,
    enrich_from_providers,
)
from orderloom.jobs.weather_fetch import WeatherFetcher
from orderloom.plans.enrichment import CloseRule
from orderloom.plans.market import CLOSE_RULES
from orderloom.sources import files
from orderloom.sources.market_providers import (
    DEFAULT_SYMBOL,
    LiveMarketProvider,
    MarketProvider,
)
from orderloom.sources.weather_providers import ARCHIVE_URL, LiveWeatherProvider


@dataclass(frozen=True)
class ExportConfig:
    """Configuration for the export job.

    Attributes:
        inputs: a CSV file or directory for each of the five raw tables.
        output_path: the output directory.
        work_folder: the directory where fetched data and request logs persist between runs.
        weather_url: the weather API endpoint.
        symbol: the stock index symbol.
        time_zone: the time zone of the orders' local timestamps and the daily weather data.
        close_rule: 'latest' or 'carried', for purchases on non-trading days.
        max_failed_share: the maximum fraction of locations whose weather requests may fail.
    """

    inputs: Mapping[str, str]
    output_path: str
    work_folder: str
    weather_url: str = ARCHIVE_URL
    symbol: str = DEFAULT_SYMBOL
    time_zone: str = LOCAL_ZONE
    close_rule: str = "latest"
    max_failed_share: float = MAX_FAILURE_RATE

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ExportConfig":
        """Load the configuration from a JSON file."""
        return cls(**json.loads(files.read_text(spark, path)))


def export_from_providers(
    spark: SparkSession,
    config: ExportConfig,
    market: MarketProvider | None = None,
    weather: WeatherFetcher | None = None,
    on_report: Callable[[FetchReport], None] | None = None,
) -> None:
    """Run the export with the given providers, defaulting to the configured live ones.

    An outage raises before any output is written, leaving the previous export intact. Inputs
    with no deliveries yield no closing prices and are also treated as an outage.
    """
    market = market or LiveMarketProvider(spark, config.symbol)
    weather = weather or WeatherFetcher(
        LiveWeatherProvider(config.weather_url, config.time_zone)
    )

    def enrich(deliveries: DataFrame, with_close: CloseRule) -> DataFrame:
        if deliveries.isEmpty():
            raise MarketOutageError("there are no purchase dates to receive closes for")
        return enrich_from_providers(
            deliveries,
            market,
            weather,
            config.work_folder,
            with_close,
            config.max_failed_share,
            on_report,
        )

    close_rule = CLOSE_RULES[config.close_rule]
    export_from_csv(
        spark,
        config.inputs,
        config.output_path,
        enrich,
        close_rule,
        zone=config.time_zone,
    )
