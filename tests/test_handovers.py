"""Test quarantine reprocessing, CSV handovers, report scripts and spend changes on synthetic data."""

import csv
import json
import os
from datetime import date

import pytest

from ledgerline import (
    CleaningRules,
    ConversionRules,
    DataQualityError,
    MissingInputError,
    StageFailedError,
)
from ledgerline.cli import main
from ledgerline.jobs.handover import convert_from_csv, load_from_csv
from ledgerline.jobs.readmit import QuarantineReprocessor
from ledgerline.jobs.scripts import run_scripts, split_statements
from ledgerline.operators.cleaning import (
    clean_and_validate_lines,
    get_valid_lines,
    get_rejected_lines,
)
from ledgerline.plans.scratch import materialize
from ledgerline.queries.publishing import explain_spend_changes
from ledgerline.schemas import CLEAN_LINE_SCHEMA, PUBLISHED_RATE_SCHEMA, RAW_LINE_SCHEMA
from ledgerline.sources.csv_files import read_external_csv
from tests.support import (
    count_rows_by_value,
    clean_line,
    make_df,
    make_payload,
    make_rate,
    make_raw_line,
    rows,
    utc,
    write_table,
)

RULES = ConversionRules(date(2024, 3, 4))
RATES = [make_rate(1, date(2024, 3, 1), "0.2")]


def write_csv(path, lines: list[dict], columns=None, **dialect) -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns or list(lines[0]), **dialect)
        writer.writeheader()
        writer.writerows(lines)
    return str(path)


def test_quarantine_reprocessing_matches_full_cleaning_and_is_idempotent(
    spark, warehouse
):
    free_form_ts = {"order_ts": "March 1, 2024 10 AM"}
    lines = [
        make_raw_line(),
        make_raw_line(**free_form_ts),
        make_raw_line(order_id="junk", order_ts="soon"),
    ]
    lines += [
        make_raw_line(
            order_id="repaired", category=None, unit_price="0", **free_form_ts
        )
    ]
    lines += [make_raw_line(order_id="nameless", customer_email=None, **free_form_ts)]
    feed_df = make_df(spark, lines, RAW_LINE_SCHEMA)
    reprocessor = QuarantineReprocessor(warehouse)
    reprocessor.open(feed_df)
    assert count_rows_by_value(reprocessor.read_quarantine(), "reason") == {
        ("invalid_date",): 4
    }
    assert [
        reprocessor.readmit(batch_id).report["readmitted"]
        for batch_id in ("first", "again")
    ] == [2, 0]

    assert count_rows_by_value(
        reprocessor.read(), "order_id", "category", "unit_price", "readmitted"
    ) == rows(
        ("o1", "Electronics", 100, False),
        ("o1", "Electronics", 100, True),
        ("repaired", "Electronics", 100, True),
    )
    recomputed_df = materialize(
        clean_and_validate_lines(feed_df, CleaningRules(free_form_times=True)), "test"
    )
    assert count_rows_by_value(
        reprocessor.read().drop("readmitted")
    ) == count_rows_by_value(get_valid_lines(recomputed_df))
    assert count_rows_by_value(reprocessor.read_quarantine()) == count_rows_by_value(
        get_rejected_lines(recomputed_df)
    )
    assert ("nameless", "incomplete") in count_rows_by_value(
        reprocessor.read_quarantine(), "order_id", "reason"
    )


@pytest.mark.parametrize(
    "last, dialect",
    [
        ("line_total_original", {"lineterminator": "\n"}),
        ("line_total_original", {"lineterminator": "\r\n"}),
        ("product_name", {"lineterminator": "\r\n"}),
        ("product_name", {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}),
    ],
)
def test_external_csv_columns_are_resolved_by_header(spark, tmp_path, last, dialect):
    product_names = [' a "b", \\ é\r\nc ', "NA", *[None] * ("quoting" not in dialect)]
    lines = [
        clean_line(product_name=name, order_ts=utc(2024, 3, 1, 1, 2, 3, 4))
        for name in product_names
    ]
    columns = sorted(
        ["note", *CLEAN_LINE_SCHEMA.names], key=lambda name: (name == last, name)
    )
    path = write_csv(tmp_path / "lines.csv", lines, columns, **dialect)
    assert count_rows_by_value(
        read_external_csv(spark, path, CLEAN_LINE_SCHEMA)
    ) == count_rows_by_value(make_df(spark, lines, CLEAN_LINE_SCHEMA))


def test_missing_or_invalid_csv_fails_stage_before_any_write(
    spark, tmp_path, warehouse
):
    rates_df = make_df(spark, RATES, PUBLISHED_RATE_SCHEMA)
    raw_df = make_df(spark, [make_raw_line()], RAW_LINE_SCHEMA)
    with pytest.raises(MissingInputError):
        convert_from_csv(str(tmp_path / "absent"), rates_df, warehouse, RULES)
    with pytest.raises(MissingInputError):
        load_from_csv(str(tmp_path / "absent"), raw_df, warehouse)
    for fx_date, error_pattern in (("soon", "soon.csv"), (None, "without an FX date")):
        path = write_csv(
            tmp_path / f"{fx_date}.csv", [clean_line(fx_reference_date=fx_date)]
        )
        with pytest.raises(Exception, match=error_pattern):
            convert_from_csv(path, rates_df, warehouse, RULES)
    with pytest.raises(DataQualityError, match="lacks the columns fx_rate_to_eur"):
        load_from_csv(path, raw_df, warehouse)
    assert not os.path.exists(warehouse.root)


def test_cli_runs_end_to_end_from_csv_to_sql_report(spark, tmp_path, warehouse, capsys):
    lines_path = write_csv(
        tmp_path / "lines.csv", [clean_line(currency=code) for code in ("RON", "USD")]
    )
    rates_path = write_table(tmp_path / "rates.parquet", RATES, PUBLISHED_RATE_SCHEMA)
    raw_path = write_table(
        tmp_path / "raw.parquet", [make_raw_line()] * 3, RAW_LINE_SCHEMA
    )
    (tmp_path / "net.sql").write_text(
        "CREATE TABLE net AS SELECT net_amount_eur FROM orders_clean"
    )

    def run_cli(command: str) -> dict:
        assert main([*command.split(), "--out", warehouse.root]) == 0
        return json.loads(capsys.readouterr().out)

    assert (
        run_cli(f"convert --lines {lines_path} --rates {rates_path}")["other_lines"]
        == 1
    )
    load_report = run_cli(
        f"load --lines {warehouse.export_path('converted_lines')} --raw {raw_path}"
    )
    assert load_report == {
        "row_counts": {"orders_raw": 3, "orders_clean": 1, "fx_rates": 1}
    }
    assert run_cli(f"report --scripts {tmp_path}") == {"row_counts": {"net": 1}}
    assert count_rows_by_value(warehouse.read("net")) == {(20,): 1}


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first_statement = "SELECT ';\\';', \";\", `;` -- it's; fine\n/* ; */ FROM t"
    assert split_statements(f"{first_statement};;\n SELECT 2; -- done") == [
        first_statement,
        "SELECT 2",
    ]


def test_scripts_run_in_order_and_failed_script_leaves_its_report_unchanged(
    spark, tmp_path, warehouse
):
    warehouse.replace("orders_clean", spark.range(4))
    scripts = {
        "a.sql": "﻿DROP TABLE IF EXISTS a; CREATE TABLE a AS SELECT 'é;' AS x FROM orders_clean",
        "b.sql": "CREATE TABLE b AS SELECT count(*) AS n FROM a; CREATE TABLE none (n INT)",
    }
    for name, script in scripts.items():
        (tmp_path / name).write_text(script, encoding="utf-8")
    databases = spark.catalog.listDatabases()
    assert run_scripts(str(tmp_path), warehouse) == {"a": 4, "b": 1, "none": 0}

    warehouse.replace("orders_clean", spark.range(2))
    (tmp_path / "b.sql").write_bytes(b"\xff not UTF-8")
    with pytest.raises(StageFailedError, match="b.sql"):
        run_scripts(str(tmp_path), warehouse)
    assert count_rows_by_value(warehouse.read("a")) == {("é;",): 4}

    (tmp_path / "b.sql").write_text(
        scripts["b.sql"] + "; SELECT raise_error('no good')"
    )
    with pytest.raises(StageFailedError, match="b.sql"):
        run_scripts(str(tmp_path), warehouse)
    assert (warehouse.read("a").count(), count_rows_by_value(warehouse.read("b"))) == (
        2,
        {(4,): 1},
    )
    assert spark.catalog.listDatabases() == databases


def test_spend_changes_are_broken_down_by_cause(answer):
    def make_line(order_id: str, sku: str, price: str | None, **overrides) -> dict:
        return make_raw_line(order_id=order_id, sku=sku, unit_price=price, **overrides)

    earlier_lines = [
        make_line("steady", "A", "10"),
        make_line("restated", "A", None),
        make_line("admitted", "B", None),
        make_line("dropped", "A", "10", category=None),
        make_line(
            "repriced", "C", "1000", currency="RON", fx_reference_date="2025-01-10"
        ),
        make_line("never booked", "D", "1", currency="USD", customer_id="2"),
        make_line("unchanged", "E", "5", status="refunded", customer_id="3"),
    ]
    later_lines = [
        earlier_lines[0] | {"status": "COMPLETED"},
        make_line("new", "B", "7"),
    ]
    later_lines += [
        make_line(order_id, "A", "30", category="Books") for order_id in ("x", "y")
    ]
    earlier_ts = utc(2024, 12, 31, 23, 59, 59)
    later_ts = utc(2025, 1, 1)
    actual = answer(
        explain_spend_changes,
        order_payloads=[
            make_payload(1, earlier_lines, fetched_at=earlier_ts),
            make_payload(2, later_lines, fetched_at=later_ts),
        ],
        rate_files=[
            (1, earlier_ts, 200, "date,rate\n2024-12-30,0.2"),
            (2, later_ts, 200, "date,rate\n2024-12-30,0.9\n2025-01-09,0.3"),
        ],
    )
    assert actual == rows(
        (1, "customer1@example.com", 230, 67, 7, 10, 110, 404),
        (3, "customer1@example.com", -5, 0, 0, 0, 0, -5),
    )
