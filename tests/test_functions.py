"""Tests for column expressions, using the Python standard library as a reference."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from orderloom.functions import clock
from orderloom.functions.csv_text import split_record
from orderloom.functions.geo import great_circle_km, valid_coordinates
from orderloom.functions.numeric import coordinate_mean
from orderloom.functions.text import normalize_name
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("zone", "year"),
    [
        ("America/Sao_Paulo", 2017),
        ("America/Sao_Paulo", 1965),
        ("Australia/Lord_Howe", 2018),
        ("Pacific/Apia", 2011),
    ],
)
def test_local_time_conversion_matches_zoneinfo(spark, zone, year):
    def get_utc_instants(local_time: datetime) -> set[datetime]:
        aware_times = [
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)
        ]
        candidates = {aware_time.astimezone(timezone.utc) for aware_time in aware_times}
        utc_to_local = {
            ts: ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in candidates
        }
        return {
            ts.replace(tzinfo=None)
            for ts in candidates
            if utc_to_local[ts] == local_time
        }

    local_times = [
        datetime(year, 1, 1) + timedelta(minutes=30 * step) for step in range(365 * 48)
    ]
    local_times += [ts - timedelta(microseconds=1) for ts in local_times]
    instants = map(get_utc_instants, local_times)
    expected = [
        (ts, len(utc), min(utc) if len(utc) == 1 else None)
        for ts, utc in zip(local_times, instants)
    ]
    occurrences = clock.local_time_occurrences("wall", zone)
    result = make_df(spark, {"wall": "timestamp_ntz"}, zip(local_times)).select(
        "wall", occurrences, F.when(occurrences == 1, clock.to_instant("wall", zone))
    )
    assert {count for _, count, _ in expected} == {0, 1, 2}
    assert_same_rows(result, expected)


def test_date_extraction_and_formatting_ignore_session_time_zone(spark):
    df = make_df(
        spark,
        {"at": "timestamp"},
        zip(["2018-01-01 01:30:00.25", "1969-12-31 23:59:59"]),
    )
    local_date = clock.date_in_zone("at", clock.LOCAL_ZONE)
    result = df.select(
        clock.format_utc("at"), clock.month_of(clock.date_in_zone("at")), local_date
    )
    assert [tuple(map(str, row)) for row in collect_sorted_rows(result)] == [
        ("1969-12-31 23:59:59", "1969-12", "1969-12-31"),
        ("2018-01-01 01:30:00.25", "2018-01", "2017-12-31"),
    ]


def test_normalize_name_handles_unicode_and_is_idempotent(spark):
    cases = {
        "\t São  Paulo\r\n": "sao  paulo",
        "SA\N{COMBINING TILDE}O": "sao",
        "Nguyễn d'Ávila": "nguyen d'avila",
        "\N{NO-BREAK SPACE}Weißtal\N{NO-BREAK SPACE}Œ": "weisstal oe",
        "ǼRØ İ": "aero i",
        "ЙОШКАР-Ола": "йошкар-ола",
        " \n": "",
        "a" + " " * 50_000 + "b ": "a" + " " * 50_000 + "b",
        None: "nan",
    }
    names_df = make_df(spark, {"name": "string"}, zip(cases)).withColumn(
        "once", normalize_name("name")
    )
    result = names_df.withColumn("twice", normalize_name("once"))
    assert_same_rows(
        result, [(name, normalized, normalized) for name, normalized in cases.items()]
    )


def test_split_record_parses_csv_writer_output(spark):
    rng = random.Random(1)
    records = [['long "field", ' * 20_000], ["x"] * 5_000 + ['"']]
    records += [
        [
            "".join(rng.choices('a,"\n\\ é', k=rng.randrange(5)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 6), k=500)
    ]

    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = make_df(spark, {"line": "string"}, zip(map(to_csv_line, records)))
    assert_same_rows(lines_df.select(split_record(F.col("line"))), list(zip(records)))


def test_valid_coordinates_accepts_boundaries_and_rejects_invalid_values(spark):
    points = [
        (90.0, -180.0),
        (90.0001, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (None, 0.0),
    ]
    df = make_df(spark, {"lat": "double", "lon": "double"}, points)
    assert collect_sorted_rows(df.filter(valid_coordinates("lat", "lon"))) == [
        (90.0, -180.0)
    ]


def test_great_circle_distances(spark):
    pairs = [
        (0.0, 0.0, 0.0, 90.0),
        (8.0, 1.0, -8.0, -179.0),
        (5.0, 5.0, 5.0, 5.0),
        (None, 0, 0, 0),
    ]
    result = make_df(spark, dict.fromkeys("abcd", "double"), pairs).select(
        great_circle_km(*"abcd")
    )
    assert_same_rows(
        result, [(6371 * math.pi / 2,), (6371 * math.pi,), (0.0,), (None,)]
    )


def test_coordinate_means_do_not_depend_on_partitioning(spark):
    rng = random.Random(2)
    values = [rng.uniform(-180, 20) for _ in range(5_000)]
    df = make_df(spark, {"degrees": "double"}, zip(values))
    means = {
        df.repartition(n).agg(coordinate_mean("degrees")).first()[0] for n in (1, 3, 7)
    }
    assert len(means) == 1
    assert means.pop() == pytest.approx(
        float(sum(map(Fraction, values)) / len(values)), rel=1e-15
    )
