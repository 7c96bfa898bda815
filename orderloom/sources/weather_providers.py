"""Daily weather data providers.

A provider makes one attempt per row of a request DataFrame (``latitude``, ``longitude``,
``start_date``, ``end_date``), with a timeout in seconds. It returns those rows with an
``http_status`` (null if there was no response) and a ``reply_body``.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.clock import LOCAL_ZONE
from orderloom.functions.geo import CELL_COLUMNS, weather_cell
from orderloom.functions.numeric import nan_to_null
from orderloom.operators.joins import lookup_join

WeatherProvider = Callable[[DataFrame, float], DataFrame]

# The public weather archive API and its field names for daily mean temperature and precipitation.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
TEMPERATURE_FIELD = "temperature_2m_mean"
PRECIPITATION_FIELD = "precipitation_sum"

_REQUEST_COLUMNS = ["latitude", "longitude", "start_date", "end_date"]
_REPLY_BUFFER_SIZE = 100


@dataclass(frozen=True)
class ArchiveWeatherProvider:
    """Offline provider that serves the live API's JSON format from a table of grid cells.

    Returns status 404 for locations whose grid cell is missing from the table.
    """

    archive: DataFrame

    def __call__(self, requests_df: DataFrame, timeout: float) -> DataFrame:
        cell_requests_df = requests_df.withColumns(
            weather_cell("latitude", "longitude")
        )
        reading = F.struct(
            "weather_date",
            F.col("weather_date").cast("string").alias("time"),
            nan_to_null("mean_temp").alias(TEMPERATURE_FIELD),
            nan_to_null("precipitation").alias(PRECIPITATION_FIELD),
        )
        # A cell has at most one reading per calendar day.
        history_df = (
            self.archive.join(cell_requests_df, list(CELL_COLUMNS), "left_semi")
            .groupBy(*CELL_COLUMNS)
            .agg(F.sort_array(F.collect_list(reading)).alias("history"))
        )
        readings_in_range = F.expr(
            "FILTER(history, day -> day.weather_date BETWEEN start_date AND end_date)"
        )
        fields = ("time", TEMPERATURE_FIELD, PRECIPITATION_FIELD)
        daily = F.struct(*[F.col(f"days.{name}").alias(name) for name in fields])
        # JSON cannot represent infinity, but a number that overflows a double is parsed as infinity.
        body = F.regexp_replace(
            F.to_json(F.struct(daily.alias("daily"))),
            '"(?<sign>-?)Infinity"',
            "${sign}1e999",
        )
        is_covered = F.isnotnull("days")
        # Repartition first, since a response is hundreds of times larger than its request.
        num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
        return (
            lookup_join(
                cell_requests_df.repartition(num_partitions, *_REQUEST_COLUMNS),
                history_df,
                CELL_COLUMNS,
                "left",
            )
            .withColumn("days", readings_in_range)
            .select(
                *requests_df.columns,
                F.when(is_covered, 200).otherwise(404).alias("http_status"),
                F.when(is_covered, body).alias("reply_body"),
            )
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body, even for HTTP errors."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveWeatherProvider:
    """Calls the weather API from ``max_concurrent`` tasks, each sending requests sequentially."""

    url: str = ARCHIVE_URL
    zone: str = LOCAL_ZONE
    max_concurrent: int = 4
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests_df: DataFrame, timeout: float) -> DataFrame:
        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _REPLY_BUFFER_SIZE):
                    chunk = batch.slice(start, _REPLY_BUFFER_SIZE)
                    requests = chunk.select(_REQUEST_COLUMNS).to_pylist()
                    statuses, bodies = zip(
                        *[self._ask(request, timeout) for request in requests]
                    )
                    chunk = chunk.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    yield chunk.append_column(
                        "reply_body", pa.array(bodies, pa.string())
                    )

        schema = StructType([*requests_df.schema]).add("http_status", "integer")
        repartitioned_df = requests_df.repartition(
            self.max_concurrent, *_REQUEST_COLUMNS
        )
        return repartitioned_df.mapInArrow(
            fetch_responses, schema.add("reply_body", "string")
        )

    def _ask(self, request: dict, timeout: float) -> tuple[int | None, str | None]:
        daily_fields = f"{TEMPERATURE_FIELD},{PRECIPITATION_FIELD}"
        query = urlencode({**request, "daily": daily_fields, "timezone": self.zone})
        try:
            return self.get(f"{self.url}?{query}", timeout)
        except (OSError, HTTPException) as error:
            logging.getLogger("orderloom.weather").warning(
                "no answer to %s: %s", query, error
            )
            return None, None
