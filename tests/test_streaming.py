"""Tests for incremental jobs with replayed or out-of-order batches."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.definitions import build_sql
from orderloom.plans.flow import OrderFlow
from orderloom.schemas import LANDED_AT, ORDER_ITEMS, ORDERS, ROW_NO, WEATHER_REPLIES
from orderloom.sources.partitioned import build_hash_layout
from orderloom.sources.tables import Tables
from orderloom.streaming import dimensions, matches, orders, totals
from orderloom.streaming.lookups import OrderLookups
from orderloom.streaming.replay import StreamReplay
from orderloom.streaming.runs import read_inbox
from tests.awkward import (
    VALID_BODY,
    item,
    with_row_numbers,
    order,
    reply,
    write_sample_dataset,
)
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the last commit to simulate a crash after the sink write, so the batch is replayed."""
    (commits_dir,) = checkpoint.rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "job", "feeds", "arrival"),
    [
        ("stream_incremental_load", orders.load_new_orders, ["raw_orders"], (0, 1)),
        (
            "stream_first_delivered_orders",
            orders.emit_delivered_orders,
            ["raw_orders"],
            (0, 1),
        ),
        (
            "stream_seller_daily_revenue",
            totals.keep_daily_revenue,
            ["raw_order_items"],
            (0, 1),
        ),
        (
            "stream_late_item_totals",
            totals.keep_seller_totals,
            ["raw_orders", "raw_order_items"],
            (0, 1),
        ),
        ("stream_order_status", orders.track_statuses, ["raw_orders"], (1, 0)),
        ("stream_feed_quality", orders.monitor_feed, ["raw_orders"], (1, 0)),
        (
            "stream_zip_centroids",
            dimensions.keep_centroids,
            ["raw_geolocation"],
            (1, 0),
        ),
        (
            "stream_weather_cache",
            dimensions.keep_weather_cache,
            ["weather_replies"],
            (1, 0),
        ),
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, name, job, feeds, arrival
):
    tables = Tables(spark, awkward_dir)
    if job is orders.load_new_orders:
        job = partial(
            job, lookups=OrderLookups.refresh(OrderFlow(tables), f"{tmp_path}/lookups")
        )
    replays = [
        StreamReplay(tables[f], tables[f].columns[:1], f"{tmp_path}/{f}", 2)
        for f in feeds
    ]
    streams = [replay.stream() for replay in replays]
    run_job = partial(
        job, *streams, path=f"{tmp_path}/table", checkpoint=f"{tmp_path}/state"
    )
    for batch_id in arrival:
        for replay in replays:
            replay.deliver(batch_id)
        run_job()
    delete_last_commit(tmp_path / "state")
    result_df = run_job().read()
    assert list((tmp_path / "state").rglob("commits/1"))
    expected = run_sql(awkward_dir, build_sql(name))
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_seller_total_is_emitted_on_order_arrival_and_updated_by_late_items(
    spark, tmp_path
):
    item_rows = with_row_numbers(
        [item("a"), item("a", price=99), item("a", 2, price=5)]
    )
    order_feed = StreamReplay(
        make_df(spark, ORDERS, with_row_numbers([order("a")])),
        [ROW_NO],
        f"{tmp_path}/o",
        1,
    )
    item_feed = StreamReplay(
        make_df(spark, ORDER_ITEMS, item_rows), [ROW_NO], f"{tmp_path}/i", 3
    )
    totals_per_run = []
    for feed, batch_id in [
        (item_feed, 0),
        (order_feed, 0),
        (item_feed, 1),
        (item_feed, 2),
    ]:
        feed.deliver(batch_id)
        streams = order_feed.stream(), item_feed.stream()
        table = totals.keep_seller_totals(
            *streams, f"{tmp_path}/table", f"{tmp_path}/state"
        )
        totals_per_run.append([row.total_order_value for row in table.read().collect()])
    assert totals_per_run == [[], [12], [12], [19]]


def test_stream_join_emits_exactly_once_across_replays_and_evicts_old_state(
    spark, tmp_path
):
    def make_feed(make_row, schema, path: str) -> StreamReplay:
        landing_dates = ["2018-01-01", "2018-01-01", "2019-01-01", "2019-01-02"]
        rows = [
            make_row("hot", landed_at=day) for day in landing_dates for _ in range(5)
        ]
        return StreamReplay(
            make_df(spark, schema, with_row_numbers(rows)),
            [LANDED_AT, ROW_NO],
            path,
            batches=4,
        )

    feeds = make_feed(item, ORDER_ITEMS, f"{tmp_path}/items"), make_feed(
        order, ORDERS, f"{tmp_path}/orders"
    )
    for batch_id in range(4):
        if batch_id > 1:
            delete_last_commit(tmp_path / "state")
        for replay in feeds:
            replay.deliver(batch_id)
        streams = [replay.stream() for replay in feeds]
        match_log = matches.emit_matches(
            *streams, f"{tmp_path}/pairs", f"{tmp_path}/state"
        )
    same_year_pairs = [
        (i, o) for i in range(1, 21) for o in range(1, 21) if (i > 10) == (o > 10)
    ]
    assert (
        collect_sorted_rows(match_log.read().select("item_row_no", "order_row_no"))
        == same_year_pairs
    )
    state_df = spark.read.parquet(f"{tmp_path}/state/waiting").select("feed", ROW_NO)
    assert collect_sorted_rows(state_df) == [
        (feed, n) for feed in ("items", "orders") for n in range(11, 21)
    ]


def test_hot_order_key_is_split_across_partitions_in_first_skewed_batch(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    items_df = make_df(spark, ORDER_ITEMS, with_row_numbers([item("hot")] * 40_000))
    batch_df = matches.get_match_candidates(
        make_df(spark, ORDERS, with_row_numbers([order("hot")])), items_df
    )
    pairs_df = matches.match_items_to_orders(batch_df, batch_df)
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 12_000


def corrupt_other_buckets(spark, folder: Path, order_id: str) -> None:
    """Overwrite every bucket except the order's with invalid Parquet so that reading them fails."""
    layout = build_hash_layout("order_id", 16)
    (order_bucket,) = (
        spark.range(1).select(layout.partition_of(F.lit(order_id))).first()
    )
    bucket_files = [
        path
        for path in list_data_files(folder)
        if path.parent.name.startswith(layout.column)
    ]
    other_files = [
        path
        for path in bucket_files
        if path.parent.name != f"{layout.column}={order_bucket}"
    ]
    assert other_files
    for path in other_files:
        path.write_text("not Parquet")


def test_single_order_batch_prunes_other_buckets(spark, tmp_path):
    order_rows = with_row_numbers([order(f"o{number}") for number in range(30)])
    item_rows = [item(row["order_id"]) for row in order_rows]
    flow = OrderFlow.read(
        spark, write_sample_dataset(tmp_path / "data", items=item_rows)
    )
    flow.tables["raw_order_items"].write.parquet(f"{tmp_path}/items")

    def ingest_orders(rows: list[dict]) -> list:
        make_df(spark, ORDERS, rows).write.mode("append").parquet(f"{tmp_path}/orders")
        order_stream = read_inbox(spark, f"{tmp_path}/orders", ORDERS)
        lookups = OrderLookups.refresh(flow, f"{tmp_path}/lookups")
        jobs = {
            "load": partial(orders.load_new_orders, order_stream, lookups),
            "status": partial(orders.track_statuses, order_stream),
            "totals": partial(
                totals.keep_seller_totals,
                order_stream,
                read_inbox(spark, f"{tmp_path}/items", ORDER_ITEMS),
            ),
        }
        return [
            job(f"{tmp_path}/{name}", f"{tmp_path}/{name} state")
            for name, job in jobs.items()
        ]

    ingest_orders(order_rows[:-1])
    corrupt_other_buckets(spark, tmp_path, "o29")
    serving_table, *bucketed_tables = ingest_orders(order_rows[-1:])
    assert serving_table.read().count() == 30
    last_order_df = make_df(spark, ORDERS, order_rows[-1:])
    assert [
        table.read_for(last_order_df).filter("order_id = 'o29'").count()
        for table in bucketed_tables
    ] == [1, 1]


def test_lookups_load_new_files_incrementally_and_rebuild_after_overwrite(
    spark, tmp_path
):
    tables = Tables(spark, write_sample_dataset(tmp_path / "shop"))
    for name in ("raw_customers", "raw_geolocation"):
        tables[name].write.parquet(f"{tmp_path}/data/{name}.parquet")
    snapshots = []
    for order_id, mode in [("a", "append"), ("b", "append"), ("c", "overwrite")]:
        items_df = make_df(spark, ORDER_ITEMS, with_row_numbers([item(order_id)]))
        items_df.write.mode(mode).parquet(f"{tmp_path}/data/raw_order_items.parquet")
        lookups = OrderLookups.refresh(
            OrderFlow.read(spark, f"{tmp_path}/data"), f"{tmp_path}/own"
        )
        stored_rows = collect_sorted_rows(lookups.items.read().select("order_id"))
        snapshots.append((stored_rows, list_data_files(tmp_path / "own")))
    assert [rows for rows, _ in snapshots] == [[("a",)], [("a",), ("b",)], [("c",)]]
    assert snapshots[0][1] < snapshots[1][1]


def test_malformed_replies_are_written_to_rejects(spark, tmp_path):
    replies = [reply(1, VALID_BODY), reply(2, "<html>"), reply(3, "<html>", status=503)]
    feed = StreamReplay(
        make_df(spark, WEATHER_REPLIES, replies), ["request_id"], f"{tmp_path}/feed", 1
    )
    feed.deliver(0)
    cache = dimensions.keep_weather_cache(
        feed.stream(), f"{tmp_path}/cache", f"{tmp_path}/state"
    )
    assert collect_sorted_rows(cache.read().select("mean_temp", "precipitation")) == [
        (None, 20.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cache_rejects").select("request_id")
    ) == [(2,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
