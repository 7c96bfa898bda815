"""Parse the weather request log into retry outcomes and daily readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import with_computed_once
from orderloom.sources.weather_providers import PRECIPITATION_FIELD, TEMPERATURE_FIELD

MAX_ATTEMPTS = 3

REPLY_SCHEMA = (
    "STRUCT<daily: STRUCT<time: ARRAY<STRING>, "
    f"{TEMPERATURE_FIELD}: ARRAY<DOUBLE>, {PRECIPITATION_FIELD}: ARRAY<DOUBLE>>>"
)

# Spark ignores anything after the first JSON value. Wrapping the body in an envelope exposes
# such trailing text, because it stops the parser from reaching the final ``sealed`` field.
_ENVELOPE = ('{"bodies":[', '],"sealed":true}')
_ENVELOPE_SCHEMA = f"bodies ARRAY<{REPLY_SCHEMA}>, sealed BOOLEAN, unreadable STRING"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_DATE_LIST = r"\A(?:[0-9]{4}-[0-9]{2}-[0-9]{2},?)*+\z"


def is_successful_attempt() -> Column:
    """Return true if the attempt received a response with a non-error HTTP status."""
    return F.expr("http_status IS NOT NULL AND http_status < 400")


def failure_cause(verdict_column: str) -> Column:
    """Return why an attempt failed: 'timeout', its HTTP status or its parse verdict; else null."""
    return (
        F.when(F.isnull("http_status"), "timeout")
        .when(~is_successful_attempt(), F.col("http_status").cast("string"))
        .otherwise(F.nullif(verdict_column, F.lit("ok")))
    )


def parse_replies(responses: DataFrame) -> DataFrame:
    """Parse each ``reply_body`` once and add its ``verdict`` and daily value arrays.

    The verdict is 'ok', 'no_daily' for a JSON object without daily values, or 'malformed'.
    When it is 'ok', ``dates`` holds valid dates and ``temperatures`` and ``precipitations``
    are at least as long.
    """
    wrapped_json = F.concat(F.lit(_ENVELOPE[0]), "reply_body", F.lit(_ENVELOPE[1]))
    envelope = F.from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON)
    body = F.get("_envelope.bodies", 0)
    daily = body["daily"]
    parsed = with_computed_once(responses, "_envelope", envelope).withColumns(
        {
            "dates": daily["time"].try_cast("array<date>"),
            "temperatures": daily[TEMPERATURE_FIELD],
            "precipitations": daily[PRECIPITATION_FIELD],
        }
    )
    is_json_object = F.isnotnull(body) & F.expr(
        "_envelope.sealed AND _envelope.unreadable IS NULL AND SIZE(_envelope.bodies) = 1"
    )
    has_valid_arrays = (
        F.array_join(daily["time"], ",").rlike(_DATE_LIST)
        & F.forall("dates", F.isnotnull)
        & (F.array_size("temperatures") >= F.array_size("dates"))
        & (F.array_size("precipitations") >= F.array_size("dates"))
    )
    verdict = (
        F.when(is_json_object & F.isnull(daily), "no_daily")
        .when(is_json_object & has_valid_arrays, "ok")
        .otherwise("malformed")
    )
    return parsed.withColumn("verdict", verdict).drop("_envelope")


def resolve_request_outcomes(
    log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per request with its ``attempts``, ``outcome`` and parsed response.

    Attempts 1 to ``max_attempts`` are counted up to the first success. Each maps to an array
    element in a single aggregation, so duplicate log rows are combined before the shuffle and
    only the first successful response is parsed.
    """
    attempt_numbers = range(1, max_attempts + 1)
    successful_attempt_no = F.when(
        is_successful_attempt() & F.col("attempt").between(1, max_attempts),
        F.col("attempt"),
    )
    attempt_statuses = [
        F.max(F.when(F.col("attempt") == n, F.struct("http_status")))
        for n in attempt_numbers
    ]
    requests = log.groupBy("request_id").agg(
        F.min(successful_attempt_no).alias("_success_no"),
        F.array(*attempt_statuses).alias("_slots"),
        *[
            F.min_by(c, successful_attempt_no).alias(c)
            for c in ("latitude", "longitude", "reply_body")
        ],
    )
    counted_attempts = F.array_compact(
        F.slice("_slots", 1, F.coalesce("_success_no", F.lit(max_attempts)))
    )
    outcome = F.when(F.isnull("_success_no"), "failed").otherwise(F.col("verdict"))
    return (
        parse_replies(requests)
        .withColumns(
            {
                "attempts": F.size(counted_attempts),
                "last_status": F.try_element_at(counted_attempts, F.lit(-1))[
                    "http_status"
                ],
                "outcome": outcome,
                "day_count": F.when(
                    F.col("verdict") == "ok", F.size("dates")
                ).otherwise(0),
            }
        )
        .drop("_success_no", "_slots")
    )


def explode_daily_readings(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each valid response into one row per day, retaining ``passthrough_columns``."""
    return (
        parsed.filter("verdict = 'ok'")
        .select("*", F.posexplode("dates").alias("day_index", "weather_date"))
        .selectExpr(
            *passthrough_columns,
            "day_index",
            "weather_date",
            "temperatures[day_index] AS mean_temp",
            "precipitations[day_index] AS precipitation",
        )
    )
