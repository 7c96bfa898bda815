"""Time zone conversions, durations and date keys.

A local time is a ``timestamp_ntz`` and an instant is a ``timestamp``. This module never casts
between the two, so results are independent of the session and system time zones.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _local_micros_sql(local_time_col: str) -> str:
    return f"(`{local_time_col}` - {_NTZ_EPOCH}) DIV {_MICROSECOND}"


def to_instant(local_time_col: str, zone: str) -> Column:
    """Convert a local time in ``zone`` to an instant; valid if ``local_time_occurrences`` is 1."""
    return F.to_utc_timestamp(
        F.expr(f"TIMESTAMP_MICROS({_local_micros_sql(local_time_col)})"), zone
    )


def local_time_occurrences(local_time_col: str, zone: str) -> Column:
    """Count the occurrences of a local time in ``zone``: 0 in a gap, 2 in an overlap, else 1.

    The time is converted using the UTC offsets in effect a day earlier and a day later. They
    differ only near a transition of any size, where each candidate is checked by a round trip.
    """
    local_micros = _local_micros_sql(local_time_col)

    def build_conversion_sql(function: str, micros: str) -> str:
        return f"UNIX_MICROS({function}(TIMESTAMP_MICROS({micros}), {zone!r}))"

    utc_candidates = [
        f"{build_conversion_sql('TO_UTC_TIMESTAMP', f'{local_micros} + {shift}')} - {shift}"
        for shift in (-MICROS_PER_DAY, MICROS_PER_DAY)
    ]
    round_trip_checks = [
        f"INT({build_conversion_sql('FROM_UTC_TIMESTAMP', micros)} = {local_micros})"
        for micros in utc_candidates
    ]
    return F.expr(
        f"IF({' = '.join(utc_candidates)}, 1, {' + '.join(round_trip_checks)})"
    )


def date_in_zone(instant: Column | str, zone: str = "UTC") -> Column:
    """Return the local date of an instant in ``zone``."""
    local_time = instant if zone == "UTC" else F.from_utc_timestamp(instant, zone)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_time) / SECONDS_PER_DAY).cast("int")
    )


def format_utc(instant_col: str) -> Column:
    """Format an instant in UTC as yyyy-MM-dd HH:mm:ss, with fractional seconds if nonzero."""
    return F.expr(
        f"STRING({_NTZ_EPOCH} + UNIX_MICROS(`{instant_col}`) * {_MICROSECOND})"
    )


def month_of(day: Column | str) -> Column:
    """Return the month of a date or local time as yyyy-MM."""
    return F.substring_index(F.to_date(day).cast("string"), "-", 2)


def year_of(day: Column | str) -> Column:
    """Return the year of a date or local time as yyyy."""
    return F.substring_index(F.to_date(day).cast("string"), "-", 1)


def wall_clock_days_between(start_col: str, end_col: str) -> Column:
    """Return the difference between two local times, in days of 86,400 seconds."""
    return F.expr(
        f"DOUBLE(CAST(`{end_col}` - `{start_col}` AS DECIMAL(18,6))) / {SECONDS_PER_DAY}"
    )


def elapsed_days(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two instants, in days of 86,400 seconds."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / MICROS_PER_DAY


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)
