"""Streaming job tests that check output after every batch. Each batch restarts from the checkpoint."""

import json
import os
import threading
from collections import Counter
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline import ConversionRules, schemas
from ledgerline.cli import main
from ledgerline.sources.incremental import IncrementalTable
from ledgerline.streaming.cleaning import clean_arriving_lines
from ledgerline.streaming.conversion import (
    convert_arriving_lines,
    reprice_as_rates_arrive,
)
from ledgerline.streaming.distinct import append_new_lines, distinct_lines_table
from ledgerline.streaming.ingestion import ingest_distinct_lines, watch_missing_values
from ledgerline.streaming.job import StreamingJob, read_landing_stream, stream_writer
from ledgerline.streaming.replay import replay
from ledgerline.streaming.totals import (
    keep_country_ranking,
    keep_customer_spend,
    keep_daily_revenue,
)
from tests.support import (
    count_rows_by_value,
    make_booked_line,
    clean_line,
    make_df,
    make_payload,
    make_rate,
    make_raw_line,
    utc,
    write_table,
)


@pytest.fixture
def stream(spark, warehouse, tmp_path):
    """Return a factory for batch runners that write input rows, restart a job and return its output."""
    landing_dir = tmp_path / "landing"
    file_ids = count()

    def run_batch(build_job, schema, *rows):
        if rows:
            write_table(landing_dir / f"{next(file_ids)}.parquet", rows, schema)
        job = build_job(read_landing_stream(spark, str(landing_dir), schema), warehouse)
        job.catch_up()
        return job.read()

    return lambda build_job, schema: partial(run_batch, build_job, schema)


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Inject a batch failure immediately after the next successful write to the named table."""
    original_merge = IncrementalTable.merge
    tables_to_fail = []

    def merge_then_crash(table, batch, rows):
        applied = original_merge(table, batch, rows)
        if tables_to_fail and table.folder.endswith(tables_to_fail[0]):
            raise OSError(f"lost the connection after {tables_to_fail.pop()}")
        return applied

    monkeypatch.setattr(IncrementalTable, "merge", merge_then_crash)
    return tables_to_fail.append


def test_duplicates_are_dropped_regardless_of_arrival_time(warehouse, stream):
    run_batch = stream(ingest_distinct_lines, schemas.ORDER_PAYLOAD_SCHEMA)
    run_batch(
        make_payload(1, [make_raw_line(), make_raw_line(sku=None)]),
        make_payload(2, "[{"),
    )
    late_lines = [
        make_raw_line(status=" COMPLETED"),
        make_raw_line(sku=" "),
        make_raw_line(sku="new"),
    ]
    lines_df = run_batch(make_payload(3, late_lines, fetched_at=utc(2030, 1, 1)))
    assert count_rows_by_value(lines_df, "sku") == Counter(
        [("SKU-EL-001",), (None,), ("new",)]
    )
    rejected_df = warehouse.incremental("refused_payloads").read()
    assert count_rows_by_value(rejected_df, "payload_id", "reason") == {
        (2, "malformed"): 1
    }


def test_batch_is_shuffled_once_into_balanced_partitions_and_few_files(
    spark, warehouse, configure, capsys
):
    def make_lines_df(num_rows: int, number_expr: str):
        return (
            spark.range(num_rows)
            .selectExpr(f"{number_expr} AS number")
            .selectExpr(
                "nullif(string(number % 7), '0') AS order_id",
                "array('2023-01-01', '2024-06-01', NULL)[int(number % 3)] AS order_ts",
                "string(number) AS sku",
            )
        )

    def print_plan(new_lines_df):
        new_lines_df.explain()
        return new_lines_df

    configure({"spark.ledgerline.taskBytes": 320_000})
    table = distinct_lines_table(warehouse, "lines")
    append_new_lines(table, make_lines_df(24_000, "if(id % 2 = 0, 0, id DIV 2)"), 0)
    append_new_lines(table, make_lines_df(18_000, "id"), 1, print_plan)
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "InMemoryRelation" not in plan
        and "Join" not in plan
    )
    assert count_rows_by_value(table.read(), "sku") == Counter(
        (str(number),) for number in range(18_000)
    )
    rows_per_file = count_rows_by_value(table.read(), "_metadata.file_path")
    assert max(rows_per_file.values()) < 1500 and len(rows_per_file) < 65

    append_new_lines(table, make_lines_df(0, "id"), 2)
    assert table.holds(2) and table.read().count() == 18_000


def test_late_payload_can_clear_alert(stream):
    run_batch = stream(watch_missing_values, schemas.ORDER_PAYLOAD_SCHEMA)
    metrics_df = run_batch(
        make_payload(1, [make_raw_line(sku=" "), *[make_raw_line()] * 18])
    )
    assert count_rows_by_value(
        metrics_df.filter("alert"), "field", "lines", "missing_lines"
    ) == {("sku", 19, 1): 1}
    metrics_df = run_batch(
        make_payload(2, [make_raw_line()], fetched_at=utc(2025, 1, 1)),
        make_payload(3, [make_raw_line()]),
    )
    assert count_rows_by_value(metrics_df, "lines", "alert") == {
        (20, False): 14,
        (1, False): 14,
    }


def test_imputed_values_are_updated_as_lines_arrive(stream, crash_after_writing):
    def count_order_prices(clean_df) -> Counter:
        return count_rows_by_value(clean_df, "order_id", "unit_price")

    run_batch = stream(clean_arriving_lines, schemas.RAW_LINE_SCHEMA)
    unpriced_line = make_raw_line(order_id="unpriced", unit_price="999999")
    assert count_order_prices(run_batch(unpriced_line)) == {}

    uncategorised_line = make_raw_line(
        order_id="uncategorised", category=None, unit_price="10"
    )
    assert count_order_prices(run_batch(uncategorised_line)) == {
        ("unpriced", 10): 1,
        ("uncategorised", 10): 1,
    }

    crash_after_writing("product_votes")
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_batch(
            unpriced_line,
            make_raw_line(order_id="conflicting", category="Books", unit_price="20"),
        )
    assert count_order_prices(run_batch()) == {
        ("unpriced", 15): 1,
        ("conflicting", 20): 1,
    }


def test_single_sku_batch_prunes_unrelated_partitions(stream, warehouse, monkeypatch):
    run_batch = stream(clean_arriving_lines, schemas.RAW_LINE_SCHEMA)
    for month, price in enumerate(["10", None], start=1):
        lines = (
            make_raw_line(sku=f"S{number}", unit_price=price) for number in range(40)
        )
        run_batch(*(line | {"order_ts": f"2023-0{month}-01"} for line in lines))

    original_read = IncrementalTable.read
    scanned_partitions = set()

    def read_spy(table, schema, parts=None):
        df = original_read(table, schema, parts)
        if threading.current_thread() is not threading.main_thread():
            scanned_partitions.update(
                (Path(table.folder).name, Path(path).parent.name)
                for path in df.inputFiles()
            )
        return df

    monkeypatch.setattr(IncrementalTable, "read", read_spy)
    clean_df = run_batch(make_raw_line(sku="S7", unit_price="20"))
    assert count_rows_by_value(clean_df, "unit_price") == {
        (10,): 79,
        (15,): 1,
        (20,): 1,
    }
    assert sorted(name for name, _ in scanned_partitions) == [
        "product_votes",
        "products",
        "repaired_lines",
    ]
    last_batch_df = warehouse.incremental("repaired_lines").read_last_batch(
        clean_df.select("sku").schema
    )
    assert count_rows_by_value(last_batch_df) == {("S7",): 1}


def test_every_input_line_is_converted_or_quarantined(spark, warehouse, stream):
    rates_df = make_df(
        spark, [make_rate(1, date(2020, 1, 1), "0.2")], schemas.PUBLISHED_RATE_SCHEMA
    )
    rules = ConversionRules(date(2024, 1, 1))
    build_job = partial(convert_arriving_lines, published=rates_df, rules=rules)
    run_batch = stream(build_job, schemas.CLEAN_LINE_SCHEMA)
    run_batch(clean_line(currency="RON"), clean_line(currency=None))
    line_before_first_rate = clean_line(
        currency="RON", fx_reference_date=date(2019, 1, 1)
    )
    assert count_rows_by_value(
        run_batch(clean_line(currency="RON"), line_before_first_rate), "net_amount_eur"
    ) == {(20,): 2}
    unconverted_df = spark.read.parquet(warehouse.path("appended", "parked_lines"))
    assert count_rows_by_value(unconverted_df, "reason") == {
        ("unsupported_currency",): 1,
        ("missing_rate",): 1,
    }


def test_only_dates_with_changed_rates_are_repriced(
    spark, warehouse, stream, crash_after_writing
):
    first_date = date(2024, 3, 1)
    second_date = date(2024, 3, 5)
    lines = [
        clean_line(currency="RON", fx_reference_date=day)
        for day in (first_date, second_date)
    ]
    build_job = partial(
        reprice_as_rates_arrive, lines=make_df(spark, lines, schemas.CLEAN_LINE_SCHEMA)
    )
    run_batch = stream(build_job, schemas.PUBLISHED_RATE_SCHEMA)

    def reprice_net_revenue(*rates) -> list:
        return [
            row.net_eur
            for row in run_batch(*rates).orderBy("fx_reference_date").collect()
        ]

    assert reprice_net_revenue(make_rate(5, second_date, "0.3")) == [None, 30]
    assert reprice_net_revenue(
        make_rate(6, first_date, "0.2"), make_rate(4, second_date, "9")
    ) == [20, 30]
    last_batch_df = warehouse.incremental("repriced_revenue").read_last_batch(
        run_batch().schema
    )
    assert count_rows_by_value(last_batch_df, "fx_reference_date") == {(first_date,): 1}

    crash_after_writing("live_rates")
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_batch(make_rate(7, second_date, None))
    assert reprice_net_revenue() == [20, 20]


def test_batch_retry_after_post_write_failure_is_idempotent(
    stream, crash_after_writing
):
    run_batch = stream(keep_customer_spend, schemas.CONVERTED_LINE_SCHEMA)
    run_batch(make_booked_line("1"))
    crash_after_writing("live_customer_spend")
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_batch(make_booked_line("10"))
    spend_df = run_batch(make_booked_line("100", order_ts=utc(2020, 1, 1)))
    assert count_rows_by_value(spend_df.drop(*schemas.CUSTOMER_KEY)) == {
        (111, 3, utc(2024, 3, 1, 10)): 1
    }


def test_refund_removes_country_from_ranking(stream):
    run_batch = stream(keep_country_ranking, schemas.CONVERTED_LINE_SCHEMA)
    ranking_df = run_batch(
        make_booked_line("40001"), make_booked_line("40000", country=None)
    )
    assert count_rows_by_value(ranking_df) == {(1, "DE", 40001): 1}
    ranking_df = run_batch(
        make_booked_line("1", status="refunded"), make_booked_line("2", country=None)
    )
    assert count_rows_by_value(ranking_df) == {(1, None, 40002): 1}


def test_late_line_updates_revenue_for_its_order_date(stream):
    run_batch = stream(keep_daily_revenue, schemas.CONVERTED_LINE_SCHEMA)
    run_batch(
        make_booked_line("1", country=None),
        make_booked_line("5", order_ts=utc(2030, 1, 1)),
    )
    revenue_df = run_batch(make_booked_line("2", country=None))
    daily_revenue = count_rows_by_value(revenue_df, "order_day", "net_eur")
    assert daily_revenue == Counter([(date(2024, 3, 1), 3), (date(2030, 1, 1), 5)])


@pytest.mark.parametrize("files", [1, 4])
def test_replay_processes_multiple_batches_across_two_runs(spark, tmp_path, files):
    spark.range(0, 12, numPartitions=files).write.parquet(str(tmp_path / "numbers"))
    batches = []

    def record_batch(batch_df, _batch_id):
        run_id = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        batches.append((run_id, [row.id for row in batch_df.collect()]))

    def build_job(stream_df, warehouse):
        return StreamingJob(
            [stream_writer(stream_df, warehouse, "notes").foreachBatch(record_batch)],
            list,
        )

    original_conf = spark.conf.getAll
    replay(
        spark,
        str(tmp_path / "numbers"),
        schemas.build_schema(id=schemas.LONG),
        build_job,
    )
    assert spark.conf.getAll == original_conf
    assert sorted(row_id for _, row_ids in batches for row_id in row_ids) == list(
        range(12)
    )
    assert len(batches) >= 3 and len({run_id for run_id, _ in batches}) == 2


def test_file_with_old_modification_time_is_still_read(stream, tmp_path):
    run_batch = stream(keep_customer_spend, schemas.CONVERTED_LINE_SCHEMA)
    run_batch(make_booked_line("1"))
    old_file = write_table(
        tmp_path / "landing/old.parquet",
        [make_booked_line("2")],
        schemas.CONVERTED_LINE_SCHEMA,
    )
    os.utime(old_file, (0, 0))
    assert count_rows_by_value(run_batch(), "total_spend_eur") == {(3,): 1}


def test_cli_resumes_from_checkpoint(spark, tmp_path, capsys):
    command = f"stream customer-spend --landing {tmp_path}/landing --out {tmp_path}/out".split()
    assert main(command) == 1
    for customer_id in (1, 2):
        line = make_booked_line(customer_id=customer_id)
        write_table(
            tmp_path / f"landing/{customer_id}.parquet",
            [line],
            schemas.CONVERTED_LINE_SCHEMA,
        )
        assert main(command) == 0
        assert json.loads(capsys.readouterr().out) == {"rows": customer_id}
