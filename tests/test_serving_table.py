"""Tests for loading, updating and querying the serving table."""

import json
from dataclasses import replace
from datetime import date

import pytest
from orderloom.jobs import upkeep
from orderloom.sources.partitioned import PartitionedTable
from tests.awkward import item, order
from tests.helpers import list_data_files, collect_sorted_rows


def row(
    order_id,
    purchased_at="2018-01-15 00:00",
    seller_id="s",
    value=10,
    lat=-23.5,
    temperature=20,
):
    delivered_at = "2018-03-11 02:30:00.5"
    return (
        order_id,
        seller_id,
        purchased_at,
        delivered_at,
        value,
        2500,
        lat,
        -46,
        temperature,
        0,
    )


STORED_ROWS = [
    row("old", "2017-06-01 00:00", "first", lat=-3.5),
    row("just before", "2018-01-14 23:59:59.999999"),
    row("at midnight"),
    row("new", "2018-03-01 00:00", "last", lat=-22),
]


def collect_order_ids(df) -> list[str]:
    return [order_id for (order_id,) in collect_sorted_rows(df.select("order_id"))]


def corrupt_partition(table: PartitionedTable, order_id: str) -> None:
    """Overwrite the order's partition with invalid Parquet so that any read of it fails."""
    partition = (
        table.read().filter(f"order_id = '{order_id}'").first()[table.layout.column]
    )
    for path in list_data_files(f"{table.path}/{table.layout.column}={partition}"):
        path.write_text("not Parquet")


def test_retention_cutoff_handles_leap_day():
    assert upkeep.retention_cutoff(date(2020, 2, 29), 1) == date(2019, 2, 28)
    assert upkeep.retention_cutoff(date(2020, 2, 29), 4) == date(2016, 2, 29)
