"""Tests for the physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import QUERIES
from orderloom.models.seller_groups import build_cohort_pairs
from orderloom.models.zones import with_nearest_zone
from orderloom.operators.joins import lookup_join, salted_join
from orderloom.plans.places import compute_zip_centroids
from orderloom.plans.totals import geocode_deliveries
from orderloom.schemas import CUSTOMER_ZIP, POINT_ZIP
from tests.awkward import item, order, write_sample_dataset
from tests.helpers import get_executed_plan, collect_sorted_rows

# Lower the thresholds so Spark plans a few thousand rows as it would a few billion.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one customer ID."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "STRING(IF(id % 3 = 0, 0, id)) AS customer_id", "MD5(STRING(id)) AS payload"
    )


def test_skew_join_applies_between_aggregations_on_the_join_key(settings, hot_rows):
    settings(LARGE_SCALE_SETTINGS)
    joined_df = lookup_join(
        hot_rows, hot_rows.groupBy("customer_id").count(), "customer_id"
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("customer_id").agg(F.max("payload"))
    )


def test_geocoding_uses_skew_joins_for_customer_and_zip(spark, settings, hot_rows):
    settings(LARGE_SCALE_SETTINGS)
    ids_df = spark.range(60_000)
    customers_df = ids_df.selectExpr(
        "STRING(id) AS customer_id", f"STRING(id) AS {CUSTOMER_ZIP}"
    )
    points_df = ids_df.selectExpr(
        "id AS row_no",
        f"STRING(id) AS {POINT_ZIP}",
        *[f"1D AS geolocation_{name}" for name in ("lat", "lng")],
        *[f"'' AS geolocation_{name}" for name in ("city", "state")],
    )
    assert (
        get_executed_plan(
            geocode_deliveries(hot_rows, customers_df, compute_zip_centroids(points_df))
        ).count("skew=true")
        == 2
    )


def test_salted_join_distributes_duplicate_lookup_rows_across_partitions(
    spark, settings
):
    settings(
        {
            **LARGE_SCALE_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    duplicates_df = spark.range(100_000).selectExpr("id DIV 100000 AS id")
    joined_df = salted_join(spark.range(5), duplicates_df, "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 25_000


def test_aqe_broadcasts_small_lookup_at_runtime(settings, hot_rows):
    settings(
        {
            **LARGE_SCALE_SETTINGS,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "100k",
        }
    )
    lookup_df = (
        hot_rows.groupBy("customer_id")
        .agg(F.min("payload").alias("least"))
        .filter("least < '01'")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(hot_rows, lookup_df, "customer_id")
    )


@pytest.mark.parametrize(
    "name", ["clean_order_items", "clean_orders", "top_sellers_by_state"]
)
def test_rank_limits_apply_before_the_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(QUERIES[name](spark, data_dir))
    )


def test_enrichment_stays_in_the_jvm_and_forces_only_the_calendar_broadcast(
    spark, settings, data_dir
):
    settings({**LARGE_SCALE_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["enriched_orders"](spark, data_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("BroadcastExchange") == 1
    assert "EqualTo(order_status,delivered)" in plan
    assert not re.search(
        "geolocation_city|landed_at|order_estimated_delivery_date", plan
    )


def test_cohort_pairs_of_a_wide_order_are_distributed_across_partitions(spark):
    order_cohorts_df = spark.range(1500).selectExpr(
        "'o' order_id", "id cohort", "1 size", "1500 width"
    )
    pairs_df = build_cohort_pairs(order_cohorts_df)
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1500 * 1499 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_far_future_delivery_generates_no_bins_outside_archive_range(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.enabled": "false"})
    dataset_dir = write_sample_dataset(
        tmp_path, [order("a", delivered="9999-12-31 10:00")], [item("a")]
    )
    result = QUERIES["transit_rain_exposure"](spark, dataset_dir)
    assert result.collect()[0].transit_days == 2_915_306
    node = result._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Generate":
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() <= 2


def test_zones_are_assigned_in_the_jvm(spark):
    points_df = spark.range(3).selectExpr("DOUBLE(id) AS latitude", "0D AS longitude")
    zones_df = with_nearest_zone(points_df, [(2.0, 1e-9), (0.0, -1e-9)]).drop(
        "longitude"
    )
    assert not re.search("Python|Arrow", get_executed_plan(zones_df))
    assert collect_sorted_rows(zones_df) == [(0.0, 2), (1.0, 1), (2.0, 1)]


def test_rollup_expands_rows_only_for_grouping_levels(spark, tiny_dir):
    plan = get_executed_plan(QUERIES["revenue_by_place"](spark, tiny_dir))
    assert plan.count("Expand") == 2 and "gid" not in plan
