"""Test rate windows, rounding and data quality checks in currency conversion."""

import os
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerline import ConversionRules, DataQualityError, ReportRules
from ledgerline.jobs.convert import CONVERTED_LINES, PARKED_LINES, convert_orders
from ledgerline.operators.conversion import convert_to_eur
from ledgerline.schemas import (
    CLEAN_LINE_SCHEMA,
    CONVERTED_LINE_SCHEMA,
    CURRENCY_RATE_SCHEMA,
    PUBLISHED_RATE_SCHEMA,
)
from tests.support import count_rows_by_value, clean_line, make_df, make_rate


def march(day: int) -> date:
    return date(2024, 3, 1) + timedelta(days=day - 1)


RULES = ConversionRules(today=march(20))


def ron(day: int, amount="100", **changes) -> dict:
    return clean_line(amount, currency="RON", fx_reference_date=march(day), **changes)


def make_input_dfs(spark, lines, rates):
    return make_df(spark, lines, CLEAN_LINE_SCHEMA), make_df(
        spark, rates, PUBLISHED_RATE_SCHEMA
    )


def test_uses_latest_valid_rate_as_of_reference_date(spark):
    rates = [
        make_rate(1, march(1), "0.10"),
        make_rate(9, march(4), "0.20"),
        make_rate(2, march(4), "2.00"),
        make_rate(3, march(6), "0.30"),
        make_rate(4, march(6), None),
        make_rate(5, march(21), "0.40"),
        make_rate(6, None, "0.50"),
    ]
    converted_df = convert_to_eur(
        *make_input_dfs(spark, map(ron, (0, 1, 3, 4, 6, 400)), rates), RULES
    )
    expected = {march(1): 10, march(3): 10, march(4): 20, march(6): 20, march(400): 20}
    assert count_rows_by_value(
        converted_df, "fx_reference_date", "line_total_eur"
    ) == Counter(expected.items())


@pytest.mark.parametrize(("age", "converted"), [(10, 1), (11, 0)])
def test_rate_window_starts_ten_days_before_earliest_line(spark, age, converted):
    lines_df, rates_df = make_input_dfs(
        spark, [ron(15)], [make_rate(1, march(15 - age), "0.2")]
    )
    assert convert_to_eur(lines_df, rates_df, RULES).count() == converted


def test_earlier_eur_line_extends_rate_window_for_all_lines(spark):
    lines_df, rates_df = make_input_dfs(
        spark, [ron(15), clean_line()], [make_rate(1, march(1), "0.2")]
    )
    assert convert_to_eur(lines_df, rates_df, RULES).count() == 2


def test_amounts_round_half_even_and_refunds_are_negative(spark):
    lines = [ron(1, "0.10"), ron(1, "0.30"), ron(1, "0.50", status="refunded")]
    converted_df = convert_to_eur(
        *make_input_dfs(spark, lines, [make_rate(1, march(1), "0.25")]), RULES
    )
    amounts = count_rows_by_value(converted_df, "line_total_eur", "net_amount_eur")
    assert {tuple(map(str, pair)) for pair in amounts} == {
        ("0.02", "0.02"),
        ("0.08", "0.08"),
        ("0.12", "-0.12"),
    }


def test_source_currency_is_configurable(spark):
    rates = [
        make_rate(1, march(1), "0.2", base_currency="RON"),
        make_rate(2, march(1), "0.5", base_currency="BGN"),
    ]
    lines_df = make_df(spark, [ron(1), clean_line(currency="BGN")], CLEAN_LINE_SCHEMA)
    rules = ConversionRules(march(20), currency="BGN")
    converted_df = convert_to_eur(
        lines_df, make_df(spark, rates, CURRENCY_RATE_SCHEMA), rules
    )
    assert count_rows_by_value(converted_df, "currency", "net_amount_eur") == {
        ("BGN", 50): 1
    }


def test_job_produces_export_quarantine_table_and_report(spark, warehouse):
    lines = [
        ron(2),
        ron(2),
        ron(3, status="refunded"),
        ron(1),
        clean_line(currency=None),
    ]
    result = convert_orders(
        *make_input_dfs(spark, lines, [make_rate(1, march(2), "0.2")]), warehouse, RULES
    )

    assert count_rows_by_value(
        warehouse.read_export(CONVERTED_LINES, CONVERTED_LINE_SCHEMA)
    ) == count_rows_by_value(result.rows)
    assert set(
        count_rows_by_value(warehouse.read(PARKED_LINES), "currency", "reason")
    ) == {
        ("RON", "missing_rate"),
        (None, "unsupported_currency"),
    }
    assert result.report == {
        "first_date": march(1),
        "last_date": march(3),
        "lines": 5,
        "eur_lines": 0,
        "ron_lines": 4,
        "other_lines": 1,
        "missing_rates": 1,
        "gross_eur": 60,
        "net_eur": 20,
        "lines_without_amount": 0,
        "earliest_rates": [
            {"fx_reference_date": march(day), "rate_to_eur": Decimal("0.2")}
            for day in (2, 3)
        ],
    }


@pytest.mark.parametrize(
    ("gate", "line", "rate_day"),
    [
        ("unsupported_currency", clean_line(currency="USD"), 1),
        ("unsupported_currency", clean_line(currency=None), 1),
        ("missing_rate", ron(0), 1),
        ("empty_rate_window", clean_line(), 2),
    ],
)
def test_strict_mode_fails_before_writing(spark, warehouse, gate, line, rate_day):
    lines_df, rates_df = make_input_dfs(
        spark, [clean_line(), line], [make_rate(1, march(rate_day), "0.2")]
    )
    with pytest.raises(DataQualityError, match=gate):
        convert_orders(lines_df, rates_df, warehouse, RULES, strict=True)
    assert not os.path.exists(warehouse.root)


def test_strict_mode_error_counts_and_exposes_all_violations(spark, warehouse):
    lines = [clean_line(currency=f"C{i}") for i in range(120)]
    with pytest.raises(DataQualityError, match="120 in all, the first 50") as exc_info:
        convert_orders(
            *make_input_dfs(spark, lines, [make_rate(1, march(1), "0.2")]),
            warehouse,
            RULES,
            True,
        )
    assert exc_info.value.violations.count() == 120


def test_detects_null_amounts_and_limits_reported_rates(spark, warehouse):
    input_dfs = make_input_dfs(
        spark,
        [ron(1), ron(2, line_total_original=None)],
        [make_rate(1, march(1), "0.2")],
    )
    with pytest.raises(DataQualityError, match="without a EUR amount"):
        convert_orders(*input_dfs, warehouse, RULES, strict=True)
    report = convert_orders(
        *input_dfs, warehouse, RULES, reports=ReportRules(listed_rates=1)
    ).report
    assert (report["lines_without_amount"], len(report["earliest_rates"])) == (1, 1)
