"""End-to-end tests for the refresh pipeline: outputs, resume behavior and the CLI."""

import csv
import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerline import ConversionRules, MissingInputError, ReportRules, StageFailedError
from ledgerline.cli import main
from ledgerline.jobs import refresh as refresh_module
from ledgerline.jobs.refresh import Input, Refresh, published_totals
from ledgerline.jobs.report import (
    CUSTOMER_SPEND,
    read_exported_reports,
    rebuild_reports,
)
from ledgerline.schemas import (
    CONVERTED_LINE_SCHEMA,
    PUBLISHED_RATE_SCHEMA,
    RAW_LINE_SCHEMA,
)
from tests.support import (
    count_rows_by_value,
    make_booked_line,
    make_df,
    make_rate,
    make_raw_line,
    write_table,
)

LINES = [
    make_raw_line(qty="500"),
    make_raw_line(customer_id="2", currency="RON"),
    make_raw_line(customer_id="3", status="refunded"),
]
TOTALS = {
    ("orders_raw", 3, None),
    ("orders_clean", 3, 49920),
    ("fx_rates", 1, None),
    ("customer_spend_eur", 3, 49920),
    ("country_category_revenue", 1, 49920),
}


def publish_rate(rates_dir: Path, seq: int, rate: str) -> None:
    write_table(
        rates_dir / f"{seq}.parquet",
        [make_rate(seq, date(2024, 3, 1), rate)],
        PUBLISHED_RATE_SCHEMA,
    )


def get_recomputed_names(stage_runs) -> list[str]:
    return [name for name, run in stage_runs.items() if not run.reused]


@pytest.fixture
def refresh(tmp_path, warehouse) -> Refresh:
    orders = Input(
        write_table(tmp_path / "orders.parquet", LINES, RAW_LINE_SCHEMA), "table"
    )
    publish_rate(tmp_path / "rates", 1, "0.2")
    rates = Input(str(tmp_path / "rates"), "table")
    return Refresh(orders, rates, warehouse, ConversionRules(date(2024, 3, 4)))


def test_resume_after_publish_failure_does_not_rerun_cleaning(refresh, monkeypatch):
    def failing_publish(converted, warehouse):
        warehouse.replace(
            "orders_clean", converted.selectExpr("int(raise_error('disk full'))")
        )

    with monkeypatch.context() as patch, pytest.raises(StageFailedError) as exc_info:
        patch.setattr(refresh_module, "publish_lines", failing_publish)
        refresh.run()
    assert exc_info.value.stage == "publish_lines"
    assert refresh.warehouse.read("orders_raw").count() == 3
    with pytest.raises(MissingInputError):
        refresh.warehouse.read("orders_clean")

    stage_runs = refresh.run(resume=True)
    assert get_recomputed_names(stage_runs) == [
        "publish_lines",
        "publish_rates",
        "report",
    ]
    assert stage_runs["clean"].report["steps"]["clean_rows"] == 3
    assert set(count_rows_by_value(published_totals(refresh.warehouse))) == TOTALS


def test_resume_reruns_only_stale_stages(refresh, tmp_path):
    refresh.run()
    assert get_recomputed_names(refresh.run(resume=True)) == []

    next(Path(refresh.warehouse.table_path("fx_rates")).glob("*.parquet")).unlink()
    assert get_recomputed_names(refresh.run(resume=True)) == ["publish_rates"]

    publish_rate(tmp_path / "rates", 2, "0.3")
    downstream_stages = ["convert", "publish_lines", "publish_rates", "report"]
    assert get_recomputed_names(refresh.run(resume=True)) == downstream_stages
    assert ("orders_clean", 3, 49930) in count_rows_by_value(
        published_totals(refresh.warehouse)
    )

    high_threshold_refresh = replace(
        refresh, reports=ReportRules(revenue_threshold_eur=50000)
    )
    assert get_recomputed_names(high_threshold_refresh.run(resume=True)) == [
        "publish_rates",
        "report",
    ]
    assert ("country_category_revenue", 0, 0) in count_rows_by_value(
        published_totals(refresh.warehouse)
    )


def test_multi_file_export_is_sorted_and_row_numbers_follow_file_order(
    spark, warehouse, as_if_large
):
    lines = [make_booked_line(str(n * 37 % 200), customer_id=n) for n in range(200)]
    spend_df = rebuild_reports(
        make_df(spark, lines, CONVERTED_LINE_SCHEMA), warehouse
    ).rows
    part_files = sorted(Path(warehouse.export_path(CUSTOMER_SPEND)).glob("*.csv"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(part_files) > 3
    assert [row["total_spend_eur"] for row in rows] == [
        f"{n}.00" for n in reversed(range(200))
    ]
    numbered_rows = count_rows_by_value(
        read_exported_reports(warehouse), "export_row", "amount_eur"
    )
    assert set(numbered_rows) == {(200 - n, n) for n in range(200)}

    warehouse.export(CUSTOMER_SPEND, spend_df.orderBy("total_spend_eur"))
    numbered_rows = count_rows_by_value(
        read_exported_reports(warehouse), "export_row", "amount_eur"
    )
    assert set(numbered_rows) == {(n + 1, n) for n in range(200)}


def test_line_exports_are_gzipped_csv_unless_compression_is_disabled(
    refresh, configure
):
    def read_customer_ids(name: str, pattern: str, opener) -> list[str]:
        customer_ids = []
        for part_file in Path(refresh.warehouse.export_path(name)).glob(pattern):
            with opener(part_file, "rt") as csv_file:
                customer_ids += [row["customer_id"] for row in csv.DictReader(csv_file)]
        return sorted(customer_ids)

    refresh.run(stop_after="convert")
    for name in ("clean_lines", "converted_lines"):
        assert read_customer_ids(name, "*.csv.gz", gzip.open) == ["1", "2", "3"]
        assert read_customer_ids(name, "*.csv", open) == []

    configure({"spark.ledgerline.gzipLineExports": "false"})
    refresh.warehouse.export_lines(
        "plain", make_df(refresh.warehouse.spark, LINES, RAW_LINE_SCHEMA)
    )
    assert read_customer_ids("plain", "*.csv", open) == ["1", "2", "3"]


def test_refresh_cannot_overwrite_its_own_input(refresh):
    with pytest.raises(ValueError, match="overlaps"):
        replace(
            refresh, orders=Input(refresh.warehouse.table_path("orders_raw"), "table")
        )


def test_unknown_stage_is_rejected_before_execution(refresh):
    with pytest.raises(ValueError, match="no stage 'polish'"):
        refresh.run(stop_after="polish")


@pytest.fixture
def command(spark, tmp_path) -> list[str]:
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders/first.json").write_text(
        json.dumps([*LINES, LINES[2] | {"coupon": "X"}])
    )
    (tmp_path / "rates.csv").write_text("date,rate\n2024-03-01,0.2\n")
    return (
        f"refresh --orders {tmp_path}/orders --orders-form files --rates {tmp_path}/rates.csv "
        f"--rates-form files --out {tmp_path}/out --today 2024-03-04 --strict"
    ).split()


def test_cli_writes_sorted_exports_from_raw_files(command, tmp_path, capsys):
    assert main([*command, "--extra-field", "coupon"]) == 0

    stages = json.loads(capsys.readouterr().out)["stages"]
    assert stages["convert"]["report"]["net_eur"] == "49820.00"
    assert [
        row["customer_id"] for row in stages["report"]["report"]["top_customers"]
    ] == [1, 2, 3]
    exports_dir = tmp_path / "out/exports"
    assert len(list(exports_dir.iterdir())) == 4
    tables = {
        table_dir.name: pq.read_table(table_dir)
        for table_dir in (tmp_path / "out/tables").iterdir()
    }
    line_table_names = {
        name
        for name, table in tables.items()
        if "sku" in table.column_names and len(table)
    }
    assert line_table_names == {"orders_raw", "judged_lines", "orders_clean"}
    part_files = sorted((exports_dir / "customer_spend_eur").glob("*.csv"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [row["total_spend_eur"] for row in rows] == ["50000.00", "20.00", "-200.00"]


def test_cli_reports_failed_stage_and_exits_nonzero(command, tmp_path, capsys):
    (tmp_path / "orders/second.json").write_text("{}")
    assert main(command) == 1
    stderr = capsys.readouterr().err
    assert "stage 'ingest_orders' failed" in stderr and "second.json" in stderr
    assert not (tmp_path / "out").exists()


def test_export_ingestion_is_all_or_nothing_even_in_non_strict_mode(
    command, tmp_path, capsys
):
    non_strict_args = [
        *command[:-1],
        "--orders-form",
        "export",
        "--stop-after",
        "ingest_orders",
    ]
    assert main(non_strict_args) == 0
    assert (
        json.loads(capsys.readouterr().out)["stages"]["ingest_orders"]["report"][
            "lines"
        ]
        == 4
    )
    (tmp_path / "orders/second.json").write_text(json.dumps(LINES)[:-1])
    assert main(non_strict_args) == 1
    assert "second.json" in capsys.readouterr().err


def test_queries_can_be_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_customers: List the 15 customers" in capsys.readouterr().out
    query_args = ["query", "top_customers", "--save", str(tmp_path / "top"), "--data"]
    assert main([*query_args, str(tmp_path / "absent")]) == 1
    assert main([*query_args, str(data_root / "sf0.001")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 15
