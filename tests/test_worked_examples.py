"""Tests for checks, reports and streams on a small synthetic dataset with hand-computed results.

The totals per order and seller are o1/s1 12, o1/s2 20, o2/s1 33, o3/s1 0 and o4/s2 100. Order o2
has a duplicate customer record, the customer of o3 has no location, and o4 has no weather data.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from orderloom.catalog import QUERIES
from orderloom.schemas import MARKET_CLOSE, LATITUDE, TEMPERATURE
from tests.awkward import VALID_BODY, item, with_row_numbers, order, point, reply
from tests.helpers import assert_same_rows, write_tables

KM_PER_DEGREE = 6371 * math.pi / 180

SAMPLE_TABLES = {
    "raw_orders": with_row_numbers(
        [
            order("o1", "ana", delivered=None, order_status="shipped"),
            order(
                "o1", "ana", delivered="2018-03-03 22:00", landed_at="2018-03-11 00:00"
            ),
            order("o2", "bia", "2018-03-02 10:00", "2018-03-05 10:00"),
            order("o3", "cai"),
            order("o4", "ana", "2018-04-01 10:00", "2018-04-02 10:00"),
            order(None, "nobody", delivered="2018-02-28 10:00"),
        ]
    ),
    "raw_order_items": with_row_numbers(
        [
            item("o1", 1, "s1", 10, 2),
            item("o1", 2, "s1", 5, None),
            item("o1", 3, "s2", 20, 0),
            item("o2", 1, "s1", 30, 3),
            item("o3", 1, "s1", 7, None, landed_at="2018-03-06 00:00"),
            item("o4", 1, "s2", 100, 0),
            item("o1", 1, "s1", 99, 2, landed_at="2018-03-07 00:00"),
        ]
    ),
    "raw_sellers": [(1, "s1", "01001", "Maceió"), (2, "s1", "1001", "Other")],
    "raw_customers": [
        ("ana", "01001"),
        *[("bia", "01002")] * 2,
        ("cai", "01009"),
        (None, "01001"),
    ],
    "raw_geolocation": with_row_numbers(
        [
            point("01001", 95.0, 0.0, "Nowhere", "XX"),
            point("01001", -23.25, -46.5, "São Paulo", None),
            point("01001", -23.75, -46.5, "Sampa", "SP"),
            point("01002", -22.5, -46.5, "Itu", "MG"),
            point("01009", math.nan, -46.5),
        ]
    ),
    "market_closes": [("2018-03-01", 2000.0), ("2018-03-02", 6000.0)],
    "weather_days": [
        (-24, -47, "2018-03-03", 20.0, 0.5),
        (-24, -47, "2018-03-04", 30.0, 12.0),
        (-23, -47, "2018-03-05", 15.0, 2.0),
        (-25, -47, "2018-04-02", 17.0, 0.0),
        (-23, -47, "2018-04-02", 18.0, 0.0),
    ],
    "weather_bounds": [(-24, -47, 0.0, 25.0, 12.0)],
    "csv_lines": [
        (
            1,
            "a",
            "order_status,order_id,order_purchase_timestamp,order_delivered_customer_date",
        ),
        (2, "a", 'delivered,"x,y",2018-03-01 09:00:00,2018-03-02 09:00:00'),
        (3, "a", ""),
        (4, "a", "NA,z,2018-02-30 10:00:00"),
        (5, "a", "delivered,w,,,surplus"),
        (6, "orders", "customer_id,customer_zip_code_prefix"),
        (7, "orders", "c,01001"),
        (8, "orders", "d,null"),
        (9, "empty", "colour"),
    ],
}


def march_date(day: int) -> date:
    return date(2018, 3, day)


APRIL_1 = date(2018, 4, 1)
APRIL_2 = date(2018, 4, 2)
LANDING_TIME = datetime(2018, 3, 5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the sample tables, with optional table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, write_tables(tmp_path, **{**SAMPLE_TABLES, **overrides})
    )


def test_evening_delivery_joins_weather_on_local_date(run):
    result_df = run("enriched_orders_local_days").select(
        "order_id", MARKET_CLOSE, TEMPERATURE
    )
    assert_same_rows(result_df, [("o1", 2000.0, 20.0)] * 2 + [("o2", 6000.0, 15.0)] * 2)


def test_imputation_retains_orders_missing_location_or_weather(run):
    imputed_df = run("enriched_orders_imputed").filter(
        "location_estimated OR weather_borrowed"
    )
    assert_same_rows(
        imputed_df.select(
            "order_id", LATITUDE, TEMPERATURE, "location_estimated", "weather_borrowed"
        ),
        [("o3", -23.0, 30.0, True, True), ("o4", -23.5, 17.0, False, True)],
    )


def test_explain_dropped_orders_reports_each_drop_reason(run):
    dropped_orders = [
        order("not_delivered", "ana", order_status="Delivered"),
        order("missing_time", "ana", bought=None),
        order("no_items", "nobody"),
        order("no_customer", None),
        order("no_location", "cai"),
        order("clock_change", "ana", bought="2017-10-15 00:30"),
        order("no_close", "ana", bought="2018-02-20 10:00"),
        order("no_weather", "ana", delivered="2018-03-09 10:00"),
    ]
    orders = with_row_numbers([*dropped_orders, order("kept", "ana")])
    items = with_row_numbers(
        [item(row["order_id"]) for row in orders if row["order_id"] != "no_items"]
    )
    reasons_df = run("explain_dropped_orders", raw_orders=orders, raw_order_items=items)
    assert_same_rows(reasons_df, [(row["order_id"],) * 2 for row in dropped_orders])


def test_daily_volume_is_compared_to_trailing_four_week_median(run):
    counts = [2] * 14 + [3] * 14 + [6, 0, 5]
    days = [
        march_date(1) + timedelta(n)
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    orders = with_row_numbers(
        [order(str(n), bought=f"{day} 10:00") for n, day in enumerate(days)]
    )
    assert_same_rows(
        run("check_daily_volume", raw_orders=orders).filter(
            "purchase_date >= '2018-03-28'"
        ),
        [
            (march_date(28), 3, None, "unknown"),
            (march_date(29), 6, 2.5, "high"),
            (march_date(30), 0, 3.0, "low"),
            (march_date(31), 5, 3.0, "ok"),
        ],
    )


def test_point_one_degree_from_zip_center_is_an_outlier(run):
    points = with_row_numbers(
        [point("1", lat, 5.0) for lat in (9.9, 10.0, 11.0)] + [point("2", 0.0, 0.0)]
    )
    outliers_df = run("stray_geolocation_points", raw_geolocation=points)
    assert_same_rows(outliers_df, [(3, "1", 11.0, 5.0, KM_PER_DEGREE)])


def test_tiers_use_cumulative_revenue_of_higher_ranked_sellers(run):
    items = [item("o1", n, f"s{n}", price, 0) for n, price in enumerate([80, 10, 5, 5])]
    tiers_df = run(
        "seller_revenue_concentration", raw_order_items=with_row_numbers(items)
    )
    assert_same_rows(
        tiers_df.select("seller_id", "tier"),
        list(zip(["s0", "s1", "s2", "s3"], "ABBC")),
    )


def test_correlation_is_negative_when_revenue_falls_as_market_rises(run):
    days = range(1, 11)
    line_items = [(n, 1, "falling", 20 - n) for n in days] + [
        (n, 2, "flat", 5) for n in days
    ]
    line_items.append((1, 3, "few", 1))
    result_df = run(
        "market_revenue_correlation",
        raw_orders=with_row_numbers(
            [order(str(n), "ana", f"2018-02-{n:02} 10:00") for n in days]
        ),
        raw_order_items=with_row_numbers(
            [item(str(n), *rest, 0) for n, *rest in line_items]
        ),
        market_closes=[(date(2018, 2, n), 2000.0 + n) for n in days],
    )
    assert_same_rows(
        result_df,
        [("falling", 10, 14.5, 2005.5, -1.0), ("flat", 10, 5.0, 2005.5, None)],
    )


def test_dense_grid_cells_cluster_diagonally_but_not_across_sparse_cells(run):
    customer_ids = [
        str(n) for n, order_count in enumerate([5, 6, 4, 5]) for _ in range(order_count)
    ]
    hotspots_df = run(
        "delivery_hotspots",
        raw_orders=with_row_numbers(
            [order(str(n), customer_id) for n, customer_id in enumerate(customer_ids)]
        ),
        raw_order_items=with_row_numbers(
            [item(str(n)) for n in range(len(customer_ids))]
        ),
        raw_customers=[(name, name) for name in "0123"],
        raw_geolocation=with_row_numbers(
            [point(str(n), n / 10 + 0.05, -n / 10 - 0.05) for n in range(4)]
        ),
    )
    assert_same_rows(
        hotspots_df, [(0, -1, 5, 0, -1, 2), (1, -2, 6, 0, -1, 2), (3, -4, 5, 3, -4, 1)]
    )


def test_weather_failure_report_counts_failed_calls_and_missing_days(run):
    replies = [
        *[reply(1, "busy", status=503)] * 2,
        reply(1, VALID_BODY, attempt=2),
        reply(1, "busy", attempt=3, status=500),
        reply(2, "busy", status=503, end_date="2018-01-05"),
        reply(3, "busy", status=503, start_date="2018-01-04", end_date="2018-01-06"),
        reply(3, VALID_BODY, attempt=4),
        reply(4, "{", start_date="2018-01-09"),
        reply(
            5, None, status=None, end_date="9999-12-31", logged_at="2018-03-06 00:00"
        ),
    ]
    assert_same_rows(
        run("weather_failure_report", weather_replies=replies),
        [
            (march_date(5), "503", 3, 5, 1, 2, 5),
            (march_date(5), "malformed", 1, 5, 0, 1, 0),
            (march_date(6), "timeout", 1, 1, 0, 1, (date.max - date(2018, 1, 1)).days),
        ],
    )
