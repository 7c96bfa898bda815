"""Tests for clustering against brute-force references and for predictions on holdout data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.definitions import build_sql
from orderloom.functions.clock import utc_midnight, wall_clock_days_between
from orderloom.models import delivery, forecast, freight, queries
from orderloom.models.medians import compute_geometric_medians
from orderloom.models.seller_groups import group_sellers
from orderloom.models.spellings import group_city_spellings
from orderloom.models.zones import fit_kmeans_zones
from orderloom.plans.flow import OrderFlow
from orderloom.schemas import (
    DELIVERED_AT,
    GEOLOCATION,
    PURCHASED_AT,
    PRECIPITATION,
    TEMPERATURE,
)
from tests.awkward import item, with_row_numbers, order, point, write_sample_dataset
from tests.helpers import (
    assert_same_rows,
    find_connected_components,
    make_df,
    collect_sorted_rows,
    run_sql,
)

POSITIONS_SCHEMA = {"zip": "string", "latitude": "double", "longitude": "double"}


def find_min_total_distance(points: np.ndarray) -> float:
    """Estimate the minimum total distance by coarse-to-fine grid search from the best input point."""

    def sum_distances(centers: np.ndarray) -> np.ndarray:
        return np.abs(centers[:, None] - points).sum(axis=1)

    grid = np.array(
        [complex(*offset) for offset in product(np.linspace(-1, 1, 11), repeat=2)]
    )
    best = points[sum_distances(points).argmin()]
    radius = np.abs(points - points.mean()).max()
    for _ in range(80):
        candidates = np.append(best + radius * grid, best)
        best = candidates[sum_distances(candidates).argmin()]
        radius = radius * 0.7
    return sum_distances(np.array([best]))[0]


def test_geometric_medians_are_close_to_the_optimum(spark):
    rng = np.random.default_rng(7)

    def make_cluster(size: int, center: complex, stddev: float) -> list[complex]:
        return list(center + stddev * (rng.normal(size=(size, 2)) @ [1, 1j]))

    points_by_zip = {
        "same": [0.1 - 0.7j] * 7,
        "pair": [0, 1j],
        "heavy point": [5 + 5j] * 501 + [6 + 5j] * 500,
        "mean on a point": [0, -3, 1, 1, 1],
        "barely at a corner": [0, 1, np.exp(2.095j)],
        "strays": make_cluster(900, -23 - 46j, 0.01) + [23 + 46j, -46 - 23j, 90 + 180j],
        "two towns": make_cluster(301, 0, 1e-6) + make_cluster(300, 3 + 4j, 0.1),
        "tiny": make_cluster(9, -10 - 50j, 1e-11),
        "neighbouring floats": [10.0, 10.0, 10.0, np.nextafter(10.0, 11)],
        **{
            f"random {n}": list(rng.standard_cauchy((n, 2)) @ [1, 1j])
            for n in range(1, 40)
        },
    }
    rows = [
        (name, complex(p).real, complex(p).imag)
        for name in points_by_zip
        for p in points_by_zip[name]
    ]
    result = collect_sorted_rows(
        compute_geometric_medians(make_df(spark, POSITIONS_SCHEMA, rows))
    )
    assert [row[:2] for row in result] == sorted(
        (name, len(points_by_zip[name])) for name in points_by_zip
    )
    assert ("same", 7, 0.1, -0.7, 0.0) in result
    for name, _, lat, lng, total_distance in result:
        points = np.array(points_by_zip[name], complex)
        assert total_distance == pytest.approx(
            np.abs(points - complex(lat, lng)).sum(), rel=1e-9, abs=0
        )
        assert total_distance <= 1.001 * find_min_total_distance(points), name


def test_kmeans_zone_left_empty_by_ties_keeps_its_centroid(spark):
    rows = [("a", 1.0, 1.0), ("a", 3.0, 3.0), ("b", 2.0, 2.0), ("c", 50.0, 50.0)]
    zones_df = fit_kmeans_zones(make_df(spark, POSITIONS_SCHEMA, rows), iterations=2)
    assert collect_sorted_rows(zones_df) == [
        (1, 3, 2.0, 2.0),
        (2, 0, 2.0, 2.0),
        (3, 1, 50.0, 50.0),
    ]


@pytest.mark.parametrize("narrow_sellers", [1, 4, 1000])
def test_seller_groups_are_exact_regardless_of_wide_order_threshold(
    spark, narrow_sellers
):
    rng = random.Random(8)
    sellers = [f"s{i}" for i in range(150)]
    sizes = [100, 12, 9, 9, 6, 5, *rng.choices([1, 2, 3, 4], k=60)]
    orders = [rng.sample(sellers, size) for size in sizes] + [sellers[:7], sellers[:8]]
    rows = [
        (f"o{i}", seller)
        for i, seller_ids in enumerate(orders)
        for seller in seller_ids
    ]
    pair_counts = Counter(
        pair for seller_ids in orders for pair in combinations(sorted(seller_ids), 2)
    )
    edges = [pair for pair, count in pair_counts.items() if count >= 2]
    degrees = Counter(seller for pair in edges for seller in pair)
    groups = find_connected_components({seller for _, seller in rows}, edges)
    items_df = make_df(spark, {"order_id": "string", "seller_id": "string"}, rows * 2)
    assert_same_rows(
        group_sellers(items_df, narrow_sellers),
        [(s, min(group), len(group), degrees[s]) for group in groups for s in group],
    )


def test_large_orders_group_sellers_without_enumerating_pairs(spark):
    sellers_df = spark.range(60_000).selectExpr("id", "LPAD(id, 5, '0') AS seller_id")
    order_id_expr = "EXPLODE(ARRAY('huge', 'as huge', 'row ' || id DIV 40)) AS order_id"
    groups_df = group_sellers(sellers_df.selectExpr("seller_id", order_id_expr))
    counts_df = groups_df.groupBy("group_id", "group_size", "linked_sellers").count()
    assert collect_sorted_rows(counts_df) == [("00000", 60_000, 59_999, 60_000)]


def test_spelling_groups_match_pairwise_comparison(spark):
    def is_one_edit_apart(short: str, long: str) -> bool:
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) == 1
        deletion_indices = range(len(long)) if len(long) == len(short) + 1 else []
        return any(long[:i] + long[i + 1 :] == short for i in deletion_indices)

    rng = random.Random(9)
    long_name = "".join(rng.choices("abc", k=20_000))
    alphabet = "ab$\N{PACKAGE}c"
    cities = ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(400)]
    counts = Counter(
        [*cities, long_name, long_name[:9_000] + long_name[9_001:], long_name[2:]]
    )
    edges = [
        pair
        for pair in combinations(sorted(counts, key=len), 2)
        if is_one_edit_apart(*pair)
    ]
    expected = [
        (
            "ZZ",
            name,
            counts[name],
            min(group, key=lambda n: (-counts[n], n)),
            len(group),
        )
        for group in find_connected_components(counts, edges)
        for name in group
    ]
    points = with_row_numbers(
        [point("1", 0.0, 0.0, city) for city in counts.elements()]
    )
    assert_same_rows(
        group_city_spellings(make_df(spark, GEOLOCATION, points)), expected
    )


@pytest.fixture(scope="module")
def delivered_orders(data_dir):
    sql = f"""
        SELECT *, epoch({DELIVERED_AT} - {PURCHASED_AT}) / 86400 AS days
        FROM ({build_sql("clean_orders")})
        SEMI JOIN ({build_sql("seller_order_totals")}) USING (order_id)
        WHERE days >= 0
    """
    return run_sql(data_dir, sql).to_pandas()


def test_delivery_predictions_outperform_median_baseline(
    spark, data_dir, delivered_orders
):
    result = queries.predict_delivery_days(spark, data_dir).toPandas()
    holdout_pdf = delivered_orders[delivered_orders[PURCHASED_AT] >= "2018-07-01"]
    median = delivered_orders[
        delivered_orders[DELIVERED_AT] < "2018-07-01"
    ].days.median()
    assert sorted(result.order_id) == sorted(holdout_pdf.order_id)
    assert result.actual_days.sum() == pytest.approx(holdout_pdf.days.sum())
    assert (result.predicted_days >= 0).all()
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 0.85 * (median - result.actual_days).abs().mean()


def test_late_delivery_predictions_meet_minimum_auc(spark, data_dir, delivered_orders):
    result = queries.predict_late_delivery(spark, data_dir).toPandas()
    holdout_pdf = delivered_orders[
        delivered_orders[PURCHASED_AT] >= "2018-07-01"
    ].dropna()
    assert sorted(result.order_id) == sorted(holdout_pdf.order_id)
    assert result.late_probability.between(0, 1).all()
    late_probs, on_time_probs = (
        result.late_probability[result.was_late == label] for label in (True, False)
    )
    assert (
        np.greater.outer(late_probs.to_numpy(), on_time_probs.to_numpy()).mean() >= 0.65
    )


def test_freight_estimates_outperform_median_baseline(spark, awkward_dir):
    items_pdf = run_sql(awkward_dir, build_sql("clean_order_items")).to_pandas()
    is_training = items_pdf.freight_value.notna() & (items_pdf.landed_at < "2018-07-01")
    result = queries.impute_missing_freight(spark, awkward_dir).toPandas()
    key_cols = ["order_id", "order_item_id"]
    assert sorted(result[key_cols].values.tolist()) == sorted(
        items_pdf[~is_training][key_cols].values.tolist()
    )
    assert (
        np.isfinite(result.predicted_freight).all()
        and (result.predicted_freight >= 0).all()
    )
    actual = result.freight_value.astype(float)
    median = items_pdf[is_training].freight_value.astype(float).median()
    assert (result.predicted_freight - actual).abs().mean() <= 0.8 * (
        median - actual
    ).abs().mean()


def test_freight_model_handles_free_shipping_on_expensive_items(spark, data_dir):
    flow = OrderFlow.read(spark, data_dir)
    cutoff = utc_midnight(queries.HOLDOUT_START)
    discounted_freight = F.expr("IF(price >= 100, 0, freight_value)")
    flow.items = flow.items.withColumn("freight_value", discounted_freight)
    median = (
        flow.items.where(F.col("landed_at") < cutoff)
        .agg(F.median("freight_value"))
        .first()[0]
    )
    mae_ratio = f"AVG(ABS(predicted_freight - freight_value)) / AVG(ABS({median} - freight_value))"
    assert (
        freight.estimate_freight(flow, cutoff).selectExpr(mae_ratio).first()[0] <= 0.8
    )


def test_delivery_model_handles_constant_forty_day_delay(spark, data_dir):
    flow = OrderFlow.read(spark, data_dir)
    cutoff = queries.HOLDOUT_START
    delayed_ts = F.expr(f"{DELIVERED_AT} + INTERVAL 40 DAYS")
    flow.totals = flow.totals.where(f"{DELIVERED_AT} >= {PURCHASED_AT}").withColumn(
        DELIVERED_AT, delayed_ts
    )
    train_df = flow.totals.where(F.to_date(DELIVERED_AT) < cutoff).dropDuplicates(
        ["order_id"]
    )
    median = train_df.agg(
        F.median(wall_clock_days_between(PURCHASED_AT, DELIVERED_AT))
    ).first()[0]
    mae_ratio = (
        f"AVG(ABS(predicted_days - actual_days)) / AVG(ABS({median} - actual_days))"
    )
    assert delivery.predict_days(flow, cutoff).selectExpr(mae_ratio).first()[0] <= 0.85


def test_seller_effects_match_dense_ridge_regression(spark, awkward_dir):
    pdf = run_sql(awkward_dir, build_sql("enriched_shipments")).to_pandas()
    pdf["days"] = (pdf[DELIVERED_AT] - pdf[PURCHASED_AT]).dt.total_seconds() / 86_400
    pdf = pdf[pdf.days >= 0]
    weather_bins = 3 * np.digitize(pdf[PRECIPITATION], [1, 10]) + np.digitize(
        pdf[TEMPERATURE], [18, 26]
    )
    factors = [
        pdf.seller_id.to_numpy(),
        (1000 * pdf.cell_lat + pdf.cell_lon).to_numpy(),
        weather_bins,
    ]
    design = np.hstack(
        [values[:, None] == np.unique(values) for values in factors]
    ).astype(float)
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (pdf.days - pdf.days.mean()))
    seller_stats = pdf.groupby("seller_id").days.agg(["size", "mean"])
    result = queries.seller_delivery_effects(spark, awkward_dir)
    assert_same_rows(
        result.drop("effect_days"), list(seller_stats.itertuples(name=None))
    )
    assert [row[3] for row in collect_sorted_rows(result)] == pytest.approx(
        effects[: len(seller_stats)], abs=0.002
    )


def test_forecast_outperforms_last_week_baseline(spark, data_dir):
    totals = run_sql(data_dir, build_sql("seller_order_totals")).to_pylist()
    weekly_counts = Counter(
        (
            row["seller_id"],
            row[PURCHASED_AT].date() - timedelta(row[PURCHASED_AT].weekday()),
        )
        for row in totals
    )
    sellers = {
        seller for seller, week in weekly_counts if week < queries.FORECAST_START
    }
    keys = sorted(product(sellers, [date(2018, 10, day) for day in (1, 8, 15, 22)]))
    result = collect_sorted_rows(queries.forecast_seller_orders(spark, data_dir))
    assert [row[:3] for row in result] == [(*key, weekly_counts[key]) for key in keys]

    def compute_msle(forecasts: list[float]) -> float:
        return np.mean(
            (np.log1p(forecasts) - np.log1p([weekly_counts[key] for key in keys])) ** 2
        )

    baseline = [weekly_counts[seller, date(2018, 9, 24)] for seller, _ in keys]
    assert compute_msle([row[3] for row in result]) <= 0.85 * compute_msle(baseline)


def test_holdout_labels_do_not_leak_into_predictions(spark, tiny_dir):
    cutoff = queries.HOLDOUT_START
    flow = OrderFlow.read(spark, tiny_dir)
    perturbed_flow = OrderFlow.read(spark, tiny_dir)
    delayed_expr = f"IF({DELIVERED_AT} >= DATE '{cutoff}', {DELIVERED_AT} + INTERVAL 9 DAYS, {DELIVERED_AT})"
    perturbed_flow.totals = flow.totals.where(
        f"{DELIVERED_AT} >= {PURCHASED_AT}"
    ).withColumn(DELIVERED_AT, F.expr(delayed_expr))
    surcharge = (F.col("landed_at") >= utc_midnight(cutoff)).cast("int") * 50
    perturbed_flow.items = flow.items.withColumn(
        "freight_value", F.col("freight_value") + surcharge
    )
    predictions = [delivery.predict_days(f, cutoff) for f in (flow, perturbed_flow)]
    assert_same_rows(*[df.drop("actual_days") for df in predictions])
    risks = [delivery.predict_lateness(f, cutoff) for f in (flow, perturbed_flow)]
    assert_same_rows(*[df.drop("was_late") for df in risks])
    estimates = [
        freight.estimate_freight(f, utc_midnight(cutoff))
        for f in (flow, perturbed_flow)
    ]
    assert_same_rows(*[df.drop("freight_value") for df in estimates])
    histories = [flow.totals, flow.totals.where(F.to_date(PURCHASED_AT) < cutoff)]
    forecasts = [
        forecast.forecast_weekly_orders(totals_df, cutoff) for totals_df in histories
    ]
    assert_same_rows(*[df.drop("actual_orders") for df in forecasts])


@pytest.mark.parametrize(
    "history", [[], [order("old")]], ids=["none", "one late order"]
)
def test_models_predict_with_little_or_no_training_data(spark, tmp_path, history):
    new_order = order("new", "unknown", "2018-08-01 10:00", "2018-08-05 10:00")
    items = [item("new", freight=None), *[item(row["order_id"]) for row in history]]
    dataset_dir = write_sample_dataset(tmp_path, [new_order, *history], items)
    predictors = [queries.predict_delivery_days, queries.predict_late_delivery]
    for query in [*predictors, queries.impute_missing_freight]:
        ((*_, prediction),) = collect_sorted_rows(query(spark, dataset_dir))
        assert 0 <= prediction < 100
