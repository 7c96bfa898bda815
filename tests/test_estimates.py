"""Tests for the approximate reports against exact results."""

from bisect import bisect_left, bisect_right

from orderloom.definitions import build_sql
from orderloom.reports import queries
from orderloom.schemas import POINT_ZIP
from tests.helpers import collect_sorted_rows, run_sql


def test_seller_reach(spark, awkward_dir):
    exact = run_sql(
        awkward_dir,
        f"""
        SELECT seller_id, count(*), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM ({build_sql("clean_order_items")}) JOIN ({build_sql("clean_orders")}) USING (order_id)
        GROUP BY seller_id
        """,
    )
    estimates = collect_sorted_rows(queries.approx_seller_reach(spark, awkward_dir))
    for approx_row, exact_row in zip(
        estimates, collect_sorted_rows(exact), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(e - c) <= max(2, 0.05 * c)
            for e, c in zip(approx_row[2:], exact_row[2:])
        )


def test_value_quantiles(spark, awkward_dir):
    exact = run_sql(
        awkward_dir,
        f"""
        SELECT coalesce(month, 'all'), list(total_order_value ORDER BY total_order_value)
        FROM (
            SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month
            FROM ({build_sql("seller_order_totals")})
        )
        GROUP BY ROLLUP (month)
        """,
    )
    result = collect_sorted_rows(queries.approx_value_quantiles(spark, awkward_dir))
    for (month, count, *estimates), (expected_month, values) in zip(
        result, collect_sorted_rows(exact), strict=True
    ):
        assert (month, count) == (expected_month, len(values))
        tolerance = 0.002 * count + 1
        for p, estimate in zip((0.01, 0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= p * count <= max_rank + tolerance
            )


def test_weather_demand(spark, awkward_dir):
    lookups = collect_sorted_rows(
        run_sql(
            awkward_dir,
            f"""
            SELECT strftime(order_purchase_timestamp, '%Y-%m'), customer_zip_code_prefix,
                order_delivered_customer_date::DATE
            FROM ({build_sql("clean_orders")}) JOIN ({build_sql("clean_customers")}) USING (customer_id)
            """,
        )
    )
    result = collect_sorted_rows(queries.approx_weather_demand(spark, awkward_dir))
    assert [row[0] for row in result] == sorted({lookup[0] for lookup in lookups})
    for month, num_lookups, *estimates in result:
        monthly_keys = [lookup[1:] for lookup in lookups if lookup[0] == month]
        cumulative_keys = {lookup[1:] for lookup in lookups if lookup[0] <= month}
        exact = (
            len(set(monthly_keys)),
            len({zip_code for zip_code, _ in cumulative_keys}),
            len(cumulative_keys),
        )
        assert num_lookups == len(monthly_keys)
        assert all(abs(e - c) <= max(3, 0.05 * c) for e, c in zip(estimates, exact))


def test_hot_keys(spark, awkward_dir):
    result = collect_sorted_rows(queries.approx_hot_keys(spark, awkward_dir))
    table_by_column = {"seller_id": "raw_order_items", "product_id": "raw_order_items"}
    table_by_column |= {"customer_id": "raw_orders", POINT_ZIP: "raw_geolocation"}
    for column, table in table_by_column.items():
        query = (
            f"SELECT {column}, count(*) FROM {table} WHERE {column} NOT NULL GROUP BY 1"
        )
        counts = dict(collect_sorted_rows(run_sql(awkward_dir, query)))
        total = sum(counts.values())
        hot_keys = {value: stats for name, value, *stats in result if name == column}
        assert hot_keys.keys() >= {
            value for value in counts if counts[value] >= 0.005 * total
        }
        for value, (estimate, total_rows) in hot_keys.items():
            assert total_rows == total and counts[value] >= 0.0025 * total
            assert abs(estimate - counts[value]) <= 0.0025 * total
