"""Tests for the shuffle and write volume of load jobs. All IDs are synthetic."""

import logging
from collections.abc import Callable
from functools import partial
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from orderloom.jobs.csv_export import export_from_csv, write_input_csvs
from orderloom.jobs.upkeep import merge_updates
from orderloom.operators import joins
from orderloom.plans.enrichment import enrich_from_archives
from orderloom.plans.flow import OrderFlow
from orderloom.plans.market import with_latest_close
from orderloom.schemas import ENRICHED, ORDER_ITEMS, ORDERS, PURCHASED_AT, ORDER_VALUE
from orderloom.sources.csv_files import read_written_csv
from orderloom.sources.scratch import stage
from orderloom.streaming.runs import read_inbox
from orderloom.streaming.totals import keep_seller_totals
from tests.awkward import item, with_row_numbers, order, write_sample_dataset
from tests.helpers import make_df, collect_sorted_rows

ORDER_COUNT = 2000


@pytest.fixture
def shuffled_rows(spark, settings):
    """Disable auto-broadcast and return a function that runs an action and counts shuffled rows."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext

    def count_shuffled_rows(action: Callable[[], object]) -> int:
        job_group = uuid4().hex
        tracker = sc.statusTracker()
        jvm_sc = sc._jsc.sc()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        # Spark evicts skipped stages from the status store first; they write no shuffle records.
        stage_ids = {n for job in jobs for n in job.stageIds if tracker.getStageInfo(n)}
        return sum(
            jvm_sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in stage_ids
        )

    return count_shuffled_rows


@pytest.fixture
def flow(spark, tmp_path) -> OrderFlow:
    """Return an OrderFlow with one line item per order."""
    order_ids = [f"o{i}" for i in range(ORDER_COUNT)]
    items = [item(order_id, product_id="lamp") for order_id in order_ids]
    dataset_dir = write_sample_dataset(
        tmp_path / "shop", [order(order_id) for order_id in order_ids], items
    )
    return OrderFlow.read(spark, dataset_dir)


@pytest.fixture(params=[1, 1 << 20])
def overlapping(request, spark, monkeypatch):
    """Return join inputs with null, duplicate and mixed-type keys, using a saturated or sparse filter."""
    monkeypatch.setattr(joins, "_FILTER_WORDS", request.param)
    left_df = spark.range(600).selectExpr("NULLIF(id DIV 2, 3) AS key", "id")
    return left_df, spark.range(400).selectExpr("INT(NULLIF(id DIV 2 * 3, 6)) AS key")


def test_semi_join_matches_builtin_left_semi(overlapping):
    left_df, right_df = overlapping
    expected = collect_sorted_rows(left_df.join(right_df, "key", "left_semi"))
    assert collect_sorted_rows(joins.semi_join(left_df, right_df, ["key"])) == expected


def test_restricted_flow_shuffles_only_matching_items(flow, shuffled_rows):
    totals_df = flow.restricted_to(stage(flow.orders.filter("order_id = 'o7'"))).totals
    assert shuffled_rows(totals_df.collect) < 20
    assert totals_df.count() == 1


def test_order_filter_does_not_change_which_duplicate_is_kept(spark, tmp_path):
    orders = [order("inside"), order("copy", bought="2018-02-27 10:00"), order("copy")]
    flow = OrderFlow.read(spark, write_sample_dataset(tmp_path, orders))
    assert collect_sorted_rows(
        flow.orders_where(F.month(PURCHASED_AT) == 3).select("order_id")
    ) == [("inside",)]


def test_totals_shuffle_each_order_and_line_item_once(flow, shuffled_rows):
    assert shuffled_rows(flow.totals.collect) == 2 * ORDER_COUNT


def test_export_from_compressed_inputs_counts_orders_without_items(
    spark, settings, flow, tmp_path, caplog
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    single_item_df = flow.tables["raw_order_items"].filter("order_id = 'o0'")
    tables = flow.tables.replacing(raw_order_items=single_item_df)
    inputs = write_input_csvs(tables, f"{tmp_path}/inputs", "gzip")
    enrich = partial(enrich_from_archives, archives=tables)
    with caplog.at_level(logging.INFO, "orderloom"):
        export_from_csv(spark, inputs, f"{tmp_path}/export", enrich, with_latest_close)
    assert f"raw_orders: {ORDER_COUNT} rows read, {ORDER_COUNT} kept" in caplog.text
    exported_df = read_written_csv(spark, f"{tmp_path}/export", ENRICHED)
    assert collect_sorted_rows(exported_df.select("order_id")) == [("o0",)]


def test_anti_join_matches_builtin_left_anti(overlapping):
    left_df, right_df = overlapping
    expected = collect_sorted_rows(left_df.join(right_df, "key", "left_anti"))
    assert collect_sorted_rows(joins.anti_join(left_df, right_df, ["key"])) == expected


def test_deduplicates_line_items_from_history_without_state_store(spark, tmp_path):
    make_df(spark, ORDERS, with_row_numbers([order("a")])).write.parquet(
        f"{tmp_path}/orders"
    )
    for line_item in reversed(with_row_numbers([item("a", price=99), item("a")])):
        make_df(spark, ORDER_ITEMS, [line_item]).write.mode("append").parquet(
            f"{tmp_path}/items"
        )
        orders_stream = read_inbox(spark, f"{tmp_path}/orders", ORDERS)
        items_stream = read_inbox(spark, f"{tmp_path}/items", ORDER_ITEMS)
        table = keep_seller_totals(
            orders_stream, items_stream, f"{tmp_path}/totals", f"{tmp_path}/progress"
        )
        assert collect_sorted_rows(table.read().select(ORDER_VALUE)) == [(12,)]
    assert not list(tmp_path.glob("progress/stream/state/*"))


def test_serving_rows_with_one_address_are_not_shuffled_by_key(flow, shuffled_rows):
    recent_df = flow.serving.filter(F.year(PURCHASED_AT) > 2000)
    assert shuffled_rows(recent_df.collect) < 4.5 * ORDER_COUNT
    assert recent_df.count() == ORDER_COUNT
