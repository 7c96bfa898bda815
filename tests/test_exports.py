"""Tests for CSV input and output, staged runs, sampling and the CLI."""

import csv
import logging
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import QUERIES
from orderloom.cli import main
from orderloom.jobs.live_export import ExportConfig, export_from_providers
from orderloom.jobs.provider_enrichment import WeatherOutageError
from orderloom.jobs.sample import is_sampled, count_rows_per_order, write_sample
from orderloom.jobs.staged_run import StagedRun
from orderloom.jobs.weather_fetch import WeatherFetcher
from orderloom.sources.csv_files import read_input_csv, write_csv
from orderloom.sources.market_providers import ArchiveMarketProvider
from orderloom.sources.tables import Tables
from orderloom.sources.weather_providers import (
    ArchiveWeatherProvider,
    LiveWeatherProvider,
    WeatherProvider,
)
from tests.awkward import item, order, write_sample_dataset
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    make_df,
    collect_sorted_rows,
    run_sql,
)

# Synthetic source exports. Order b is purchased on a Saturday and sorts by ID after a Monday order.
INPUTS = {
    "orders": "order_status,order_id,customer_id,order_purchase_timestamp,"
    "order_delivered_customer_date\n"
    "shipped,b,c,2018-03-03 10:00:00,\n"
    "delivered,b,c,2018-03-03 10:00:00,2018-03-09 22:30:00\n"
    "delivered,a,c,2018-03-05 10:00:00,2018-03-09 10:00:00\n"
    "delivered,a,NA,2018-03-05 10:00:00,2018-03-09 10:00:00\n",
    "order-items": "order_id,order_item_id,product_id,seller_id,note,price,freight_value\n"
    'a,1,p,s,"one, ""two""",10.00,2.50\na,2,p,s,,5.00,N/A\nb,1,p,s,,1.00,1.00\n',
    "sellers": "seller_id,seller_zip_code_prefix,seller_city\ns,01037,Maceió\ns,1,Other\n",
    "customers": "customer_id,customer_zip_code_prefix\nc,01037\n",
    "geolocation": "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,"
    "geolocation_city,geolocation_state\n01037,1.5,-70.5,Vila,ZZ\n1037,2.5,-70.5,Vila,ZZ\n",
}


def expected_export(saturday_close: float) -> list[str]:
    return [
        "a,s,2018-03-05 13:00:00+00:00,2018-03-09 13:00:00+00:00,12.50,2110.0,1.5,-70.5,25.0,1.0",
        f"b,s,2018-03-03 13:00:00+00:00,2018-03-10 01:30:00+00:00,2.00,{saturday_close},1.5,-70.5,"
        "25.0,1.0",
    ]


def read_exported_lines(folder: Path) -> list[str]:
    part_files = sorted(folder.glob("part-*.csv"))
    return [line for path in part_files for line in path.read_text().splitlines()[1:]]


@pytest.fixture
def drop(tmp_path) -> Path:
    folder = tmp_path / "drop"
    folder.mkdir()
    for name, text in INPUTS.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return folder


@pytest.fixture
def export_command(spark, tmp_path, drop) -> list[str]:
    input_args = [f"--{name}={drop}/{name}.csv" for name in INPUTS]
    archive_dir = write_sample_dataset(tmp_path / "archives")
    return [
        "export-csv",
        *input_args,
        f"--archives={archive_dir}",
        f"--output={tmp_path}/the export",
    ]


def test_export_csv_supports_both_close_rules(tmp_path, export_command, caplog):
    main(export_command)
    assert read_exported_lines(tmp_path / "the export") == expected_export(
        saturday_close=2110.0
    )
    assert "raw_orders: 4 rows read, 2 kept" in caplog.text
    assert "raw_sellers: 2 rows read, 1 kept" in caplog.text
    assert "raw_customers: 1 rows read, 1 kept" in caplog.text
    assert expected_export(2110.0)[1] in caplog.text

    main([*export_command, "--close-rule=latest"])
    assert read_exported_lines(tmp_path / "the export") == expected_export(
        saturday_close=2100.0
    )


def test_missing_column_logs_error_and_fails_export(drop, export_command, caplog):
    (drop / "customers.csv").write_text("customer_id\nc\n")
    with pytest.raises(ValueError, match="customer_zip_code_prefix"):
        main(export_command)
    assert [record.levelno for record in caplog.records] == [logging.ERROR]


def test_export_drop_quarantines_malformed_lines(spark, tmp_path, drop):
    (drop / "more.csv").write_text('order_item_id,order_id\n"open\nfirst,a\n')
    paths = {
        "archives": write_sample_dataset(tmp_path / "data"),
        "output": tmp_path / "out",
        "drop": drop,
    }
    main(
        [
            "export-drop",
            f"--quarantine={tmp_path}/bad",
            *[f"--{k}={v}" for k, v in paths.items()],
        ]
    )
    assert read_exported_lines(tmp_path / "out") == expected_export(
        saturday_close=2100.0
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").select("reason", "line_text")
    assert collect_sorted_rows(quarantined_df) == [
        ("layout", '"open'),
        ("value", "first,a"),
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(10)
    characters = "a\"',\n\r\\ \t#\0\ufeff\u2028é"
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 4))) for _ in range(8000)]
    schema = {"a": "string", "b": "string"}
    rows = list(zip(texts[::2], texts[1::2]))
    write_csv(make_df(spark, schema, rows), str(tmp_path))
    assert_same_rows(read_input_csv(spark, str(tmp_path), schema).select(*schema), rows)


def test_row_order_is_preserved_across_files_and_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, numbers in {"a.csv": range(100), "b.csv": range(100, 3000)}.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([["n"], *zip(numbers)])
    df = read_input_csv(spark, str(tmp_path), {"n": "int"})
    assert [row.n for row in df.orderBy("row_no").collect()] == list(range(3000))


def test_only_multiline_csv_files_are_read_in_a_single_task(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "plain [1].csv").write_text("city\n" + '"a, ""b"""\n' * 2000)
    (tmp_path / "50% broken.csv").write_text("city\n" + '"c\nd"\n' * 2000)
    df = read_input_csv(spark, str(tmp_path), {"city": "string"})
    by_city = df.withColumn("task", F.spark_partition_id()).groupBy("city")
    counts_df = by_city.agg(F.count("*"), F.count_distinct("task") >= 10)
    assert collect_sorted_rows(counts_df) == [
        ('a, "b"', 2000, True),
        ("c\nd", 2000, False),
    ]


@pytest.mark.parametrize("line", ["a,10,50,2.00", "a,10,50,", '"a\nb",10,50,2.00'])
def test_csv_reader_rejects_extra_fields(spark, tmp_path, line):
    (tmp_path / "items.csv").write_text(f"id,price,freight\n{line}\n")
    with pytest.raises(Exception, match="too many fields"):
        read_input_csv(spark, str(tmp_path), {"price": "decimal(12,2)"}).collect()


def test_csv_reader_handles_short_rows_integral_floats_and_six_digit_part_numbers(
    spark, tmp_path
):
    (tmp_path / "part-100000-a.csv").write_text('n,note,more\n2.00,"x\ny"\n3\n')
    (tmp_path / "part-99999-a.csv").write_text("n,note,more\n1.0\n")
    df = read_input_csv(spark, str(tmp_path), {"n": "bigint", "more": "string"})
    ordered_rows = df.orderBy("row_no").drop("row_no").collect()
    assert ordered_rows == [(1, None), (2, None), (3, None)]


def test_weather_outage_fails_export_and_preserves_previous_output(
    spark, tmp_path, drop
):
    archives = Tables(spark, write_sample_dataset(tmp_path / "archives"))
    inputs = {f"raw_{name.replace('-', '_')}": f"{drop}/{name}.csv" for name in INPUTS}

    def run_export(run_name: str, weather_provider: WeatherProvider) -> None:
        config = ExportConfig(inputs, f"{tmp_path}/export", f"{tmp_path}/{run_name}")
        market_provider = ArchiveMarketProvider(archives["market_closes"])
        export_from_providers(
            spark, config, market_provider, WeatherFetcher(weather_provider, attempts=1)
        )

    run_export("good", ArchiveWeatherProvider(archives["weather_days"]))
    with pytest.raises(WeatherOutageError, match="1 of 1 locations"):
        run_export("bad", LiveWeatherProvider(get=lambda url, timeout: (503, "busy")))
    assert read_exported_lines(tmp_path / "export") == expected_export(
        saturday_close=2100.0
    )
    failures_df = spark.read.parquet(f"{tmp_path}/bad/log/*/failures")
    assert collect_sorted_rows(failures_df.select("zip", "lookups", "error")) == [
        ("01037", 2, "503")
    ]


def test_interrupted_run_resumes_without_rerunning_completed_stages(spark, tmp_path):
    dataset_dir = write_sample_dataset(
        tmp_path / "data", [order("a")], [item("a"), item("a", 2, "other")]
    )
    run = StagedRun(Tables(spark, dataset_dir), str(tmp_path / "run"))
    completed_files = set()
    for interrupted_stage in ("extract", "transform", "enrich", "load"):

        def interrupt(stage: str, interrupted_stage: str = interrupted_stage) -> None:
            if stage == interrupted_stage:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            run.run(interrupt)
        assert not Path(run.final_path).exists()
        assert completed_files <= list_data_files(run.folder)
        incomplete_files = list_data_files(tmp_path / "run/stages" / interrupted_stage)
        completed_files = list_data_files(run.folder) - incomplete_files
        for path in incomplete_files:
            # Simulate a file corrupted by an interrupted write.
            path.write_text("cut off")

    assert run.run() == ["load"]
    assert run.run() == []
    assert_same_rows(run.final_table(), QUERIES["enriched_orders"](spark, dataset_dir))
    assert run.final_table().count() == 2


def test_table_cli_commands_run_end_to_end(spark, tmp_path):
    dataset_dir = write_sample_dataset(tmp_path / "data", [order("a")], [item("a")])
    inbox = tmp_path / "raw_orders"
    Tables(spark, dataset_dir)["raw_orders"].write.parquet(str(inbox))
    data_arg = f"--data-dir={dataset_dir}"
    table_arg = f"--table={tmp_path}/table"
    main(
        [
            "load-new-orders",
            data_arg,
            table_arg,
            f"--inbox={inbox}",
            f"--checkpoint={tmp_path}/state",
        ]
    )
    main(["backfill", data_arg, table_arg, "--first=2018-03-01", "--last=2018-03-31"])
    main(["merge", data_arg, table_arg])
    main(["compact", table_arg])
    main(
        [
            "archive",
            table_arg,
            f"--archive={tmp_path}/old",
            "--as-of=2020-01-01",
            "--years=1",
        ]
    )
    follow_args = [
        f"--output={tmp_path}/status",
        f"--checkpoint={tmp_path}/status state",
    ]
    main(["follow", "order-status", f"--inboxes={tmp_path}", *follow_args])
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("table", "old", "status")
    ]
    assert [df.count() for df in output_dfs] == [0, 1, 1]


def test_sample_includes_all_related_rows_exactly_once(spark, awkward_dir, tmp_path):
    source_counts = run_sql(
        awkward_dir,
        """
        WITH homes AS (FROM raw_orders JOIN raw_customers USING (customer_id))
        SELECT
            id,
            (SELECT count(*) FROM raw_orders WHERE order_id = id),
            (SELECT count(*) FROM raw_order_items WHERE order_id = id),
            (SELECT count(*) FROM raw_customers
                JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders) USING (customer_id)
                WHERE order_id = id),
            (SELECT count(DISTINCT s.row_no)
                FROM raw_sellers s JOIN raw_order_items USING (seller_id) WHERE order_id = id),
            (SELECT count(DISTINCT g.row_no) FROM raw_geolocation g
                JOIN homes ON customer_zip_code_prefix = geolocation_zip_code_prefix
                WHERE order_id = id)
        FROM (SELECT DISTINCT order_id AS id FROM raw_orders WHERE order_id IS NOT NULL)
        """,
    )
    sample = write_sample(Tables(spark, awkward_dir), str(tmp_path))
    sample_counts = collect_sorted_rows(count_rows_per_order(sample))
    assert set(sample_counts) < set(collect_sorted_rows(source_counts))
    assert (
        abs(len(sample_counts) - 0.05 * source_counts.num_rows)
        <= math.sqrt(source_counts.num_rows) + 1
    )


def test_sampling_depends_only_on_order_id_and_seed(spark):
    def sample_ids(num_orders: int, fraction: float, seed: int) -> set[int]:
        orders_df = spark.range(num_orders).selectExpr("id", "STRING(id) AS order_id")
        return {
            row.id for row in orders_df.filter(is_sampled(fraction, seed)).collect()
        }

    assert sample_ids(500, 0.2, 1) == {
        order_id for order_id in sample_ids(1000, 0.2, 1) if order_id < 500
    }
    assert sample_ids(500, 0.2, 1) != sample_ids(500, 0.2, 2)
    assert (len(sample_ids(500, 0, 1)), len(sample_ids(500, 1, 1))) == (0, 500)
