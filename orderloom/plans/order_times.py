"""Convert local order timestamps to UTC and derive the lookup dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    LOCAL_ZONE,
    date_in_zone,
    local_time_occurrences,
    to_instant,
)
from orderloom.schemas import DELIVERED_AT, PURCHASED_AT


def has_unambiguous_times(zone: str = LOCAL_ZONE) -> Column:
    """Return true if neither the purchase nor the delivery time is in a DST gap or overlap."""
    return (local_time_occurrences(PURCHASED_AT, zone) == 1) & (
        local_time_occurrences(DELIVERED_AT, zone) == 1
    )


def validate_order_times(orders: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each order's purchase and delivery times in UTC, or null with the reason."""
    local_time_columns = {"purchase": PURCHASED_AT, "delivered": DELIVERED_AT}
    statuses = F.lit(["skipped", "ok", "repeated"])
    checks = {
        f"{name}_check": F.get(statuses, local_time_occurrences(column, zone))
        for name, column in local_time_columns.items()
    }
    utc_columns = [
        F.when(F.col(f"{name}_check") == "ok", to_instant(column, zone)).alias(
            f"{name}_utc"
        )
        for name, column in local_time_columns.items()
    ]
    return orders.withColumns(checks).select("order_id", *utc_columns, *checks)


def with_instants(
    rows: DataFrame, zone: str = LOCAL_ZONE, day_zone: str = "UTC"
) -> DataFrame:
    """Convert the local purchase and delivery times to UTC and add the lookup dates.

    ``purchase_date`` and ``weather_date`` are the purchase and delivery dates in ``day_zone``.
    """
    utc_rows = rows.withColumns(
        {name: to_instant(name, zone) for name in (PURCHASED_AT, DELIVERED_AT)}
    )
    return utc_rows.withColumns(
        {
            "purchase_date": date_in_zone(PURCHASED_AT, day_zone),
            "weather_date": date_in_zone(DELIVERED_AT, day_zone),
        }
    )


def convert_to_utc(
    rows: DataFrame, zone: str = LOCAL_ZONE, day_zone: str = "UTC"
) -> DataFrame:
    """Drop rows with ambiguous or nonexistent local times, then apply ``with_instants``."""
    return with_instants(rows.filter(has_unambiguous_times(zone)), zone, day_zone)
