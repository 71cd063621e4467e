"""Test order cleaning on synthetic lines with deliberate data quality defects."""

import os
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgerline import CleaningRules, ConversionRules, DataQualityError
from ledgerline.jobs.clean import CLEAN_LINES, clean_orders
from ledgerline.operators.audits import count_fractional_values
from ledgerline.operators.cleaning import (
    clean_lines,
    clean_and_validate_lines,
    get_rejected_lines,
)
from ledgerline.operators.conversion import convert_to_eur
from ledgerline.operators.reports import (
    get_booked_rates,
    country_ranking,
    customer_spend,
)
from ledgerline.schemas import (
    CLEAN_LINE_SCHEMA,
    PUBLISHED_RATE_SCHEMA,
    RAW_LINE_SCHEMA,
    TEXT,
    build_schema,
)
from ledgerline.sources.warehouse import Warehouse
from tests.support import count_rows_by_value, make_df, make_rate, make_raw_line, utc

BOOK_FIELDS = {"sku": "SKU-BK-001", "category": "Books"}
RON_BOOK_FIELDS = BOOK_FIELDS | {"currency": "RON", "unit_price": "1000"}
DEFECT_CASES = [
    {},
    {"order_id": "o1", "status": " COMPLETED ", "currency": "eur"},
    {"order_id": "o1", "sku": "SKUEL001"},
    {"unit_price": "999999", "qty": "2"},
    {"unit_price": "300", "order_ts": "junk"},
    {"unit_price": "200", "status": "refunded"},
    {"unit_price": "5000", "status": "test"},
    {"status": None},
    {"unit_price": "7000", "qty": "0"},
    BOOK_FIELDS | {"status": "test"},
    RON_BOOK_FIELDS
    | {"category": " ", "customer_id": None, "customer_email": "customer2@example.com"}
    | {
        "order_ts": "1709287200",
        "country": "ro",
        "qty": "250",
        "fx_reference_date": "2024-03-03",
    },
    RON_BOOK_FIELDS
    | {
        "customer_id": "3",
        "customer_email": "customer3@example.com",
        "order_ts": "1709287200000",
    }
    | {"country": "HU", "qty": "160", "fx_reference_date": "2024-03-20"},
    {
        "sku": "SKU-FA-O03",
        "category": "Fashion",
        "unit_price": "0.125",
        "order_ts": "03/04/2024",
    },
    {"sku": "SKU-FA-003", "category": "Shoes", "order_ts": "13/04/2024 10:00"},
    {"sku": "SKU-FA-003", "category": None},
    {"sku": "SKU HK 003", "category": "Home", "unit_price": "-5"},
    BOOK_FIELDS
    | {
        "sku": "SKU-BK-002",
        "customer_id": "abc",
        "customer_email": "guest@example.com",
    },
    BOOK_FIELDS
    | {"sku": "bk2", "country": None, "unit_price": "45000", "order_ts": "20240301"}
    | {"customer_email": "Customer1@example.com"},
    {"qty": "n/a"},
    BOOK_FIELDS | {"sku": "SKU-BK-002", "fx_reference_date": ""},
]


def make_feed_df(spark, line_overrides, schema=RAW_LINE_SCHEMA):
    lines = [
        make_raw_line(order_id=f"o{n}") | overrides
        for n, overrides in enumerate(line_overrides, start=1)
    ]
    return make_df(spark, lines, schema)


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("cleaned")))
    return warehouse, clean_orders(make_feed_df(spark, DEFECT_CASES), warehouse)


def test_reports_counts_for_each_cleaning_step(cleaned):
    _, result = cleaned
    assert result.report["steps"] == {
        "raw_rows": 20,
        "duplicates": 1,
        "skus_fixed": 3,
        "ids_missing": 2,
        "categories_missing": 2,
        "test_rows": 2,
        "null_status": 1,
        "invalid_qty": 2,
        "invalid_prices": 2,
        "prices_repaired": 1,
        "prices_unresolved": 1,
        "invalid_dates": 2,
        "incomplete": 2,
        "clean_rows": 9,
    }
    assert result.report["remaining"] == {
        "lines": 9,
        "null_cells": 1,
        "sentinel_prices": 0,
        "nonpositive_prices": 0,
        "malformed_skus": 1,
    }


def test_export_matches_clean_lines(cleaned):
    warehouse, result = cleaned
    assert count_rows_by_value(
        warehouse.read_export(CLEAN_LINES, CLEAN_LINE_SCHEMA)
    ) == count_rows_by_value(result.rows)


def test_rejected_lines_keep_raw_values_and_first_rejection_reason(cleaned):
    warehouse, _ = cleaned
    rejected_df = get_rejected_lines(warehouse.read("judged_lines"))
    assert dict(count_rows_by_value(rejected_df, "order_id", "reason").keys()) == {
        "o5": "invalid_date",
        "o7": "test",
        "o8": "null_status",
        "o9": "invalid_qty",
        "o10": "test",
        "o15": "incomplete",
        "o16": "unresolved_price",
        "o17": "incomplete",
        "o19": "invalid_qty",
        "o20": "invalid_date",
    }
    assert ("SKU HK 003", "-5") in count_rows_by_value(rejected_df, "sku", "unit_price")


def test_clean_lines_produce_expected_reports(spark, cleaned):
    published_rates = [
        make_rate(1, date(2024, 2, 29), "0.19"),
        make_rate(2, date(2024, 3, 1), "0.21"),
        make_rate(3, date(2024, 3, 1), "0.20"),
        make_rate(4, date(2024, 3, 4), "0.25"),
    ]
    rules = ConversionRules(today=date(2024, 3, 4))
    converted_df = convert_to_eur(
        cleaned[1].rows, make_df(spark, published_rates, PUBLISHED_RATE_SCHEMA), rules
    )

    net_amounts = {
        "o4": 300,
        "o6": -200,
        "o11": 50000,
        "o12": 40000,
        "o14": 100,
        "o18": 45000,
    }
    expected = Counter(
        [*net_amounts.items(), ("o1", 100), ("o1", 100), ("o13", Decimal("0.12"))]
    )
    assert count_rows_by_value(converted_df, "order_id", "net_amount_eur") == expected
    assert set(count_rows_by_value(customer_spend(converted_df))) == {
        (2, "customer2@example.com", 50000),
        (1, "Customer1@example.com", 45000),
        (3, "customer3@example.com", 40000),
        (1, "customer1@example.com", Decimal("400.12")),
    }
    assert set(count_rows_by_value(country_ranking(converted_df))) == {
        (1, "RO", 50000),
        (2, None, 45000),
    }
    assert set(
        count_rows_by_value(
            get_booked_rates(converted_df), "fx_reference_date", "rate_to_eur"
        )
    ) == {
        (date(2024, 3, 3), Decimal("0.20")),
        (date(2024, 3, 20), Decimal("0.25")),
    }


def test_result_is_unchanged_without_broadcast_joins(spark, cleaned, as_if_large):
    assert count_rows_by_value(
        clean_lines(make_feed_df(spark, DEFECT_CASES).repartition(5))
    ) == count_rows_by_value(cleaned[1].rows)


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    schema = build_schema(RAW_LINE_SCHEMA, **{"gift.note": TEXT})
    line_overrides = [
        {"order_id": "o1", "gift.note": note} for note in (" a", " a", "b", " ", None)
    ]
    clean_df = clean_lines(make_feed_df(spark, line_overrides, schema))
    assert clean_df.columns == [*schema.names, "line_total_original"]
    assert count_rows_by_value(clean_df, "`gift.note`") == Counter(
        [(" a",), ("b",), (None,)]
    )


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(DataQualityError, match="lacks the columns sku, qty"):
        clean_lines(make_feed_df(spark, [{}]).drop("qty", "sku"))


def test_price_is_not_imputed_when_median_is_a_placeholder(spark):
    feed_df = make_feed_df(
        spark, [{"unit_price": price} for price in ("999998", "1000000", None)]
    )
    assert set(count_rows_by_value(clean_lines(feed_df), "order_id")) == {
        ("o1",),
        ("o2",),
    }


def test_applies_custom_cleaning_rules(spark):
    rules = CleaningRules(
        free_form_times=True, placeholder_prices=(1, 2), sku_fixes={"x": "SKU-EL-001"}
    )
    feed_df = make_feed_df(
        spark, [{}, {"sku": "x", "unit_price": "2", "order_ts": "March 1, 2024 10 AM"}]
    )
    expected = ("SKU-EL-001", 100, utc(2024, 3, 1, 10))
    assert count_rows_by_value(
        clean_lines(feed_df, rules), "sku", "unit_price", "order_ts"
    ) == {expected: 2}


def test_counts_only_fractional_values_that_affect_cleaning(spark):
    counted_cases = [{"qty": "1.5"}, {"qty": "0.5", "unit_price": "0"}]
    counted_cases.append({"customer_id": "1.5", "status": "test"})
    ignored_cases = [
        {"qty": "-1.5"},
        {"qty": "1.5", "status": "test"},
        {"qty": "1.5", "order_ts": "junk"},
    ]
    validated_df = clean_and_validate_lines(
        make_feed_df(
            spark,
            [*counted_cases, *ignored_cases, {"qty": "2.0", "customer_id": "1.0"}],
        )
    )
    assert tuple(count_fractional_values(validated_df).first()) == (1, 2)


def test_total_overflow_is_counted_and_fails_in_strict_mode(spark, warehouse):
    feed_df = make_feed_df(spark, [{}, {"qty": "9" * 18}])
    with pytest.raises(DataQualityError, match="overflow: 1 in all"):
        clean_orders(feed_df, warehouse, strict=True)
    assert clean_orders(feed_df, warehouse).report["overflowed_totals"] == 1


def test_strict_mode_fails_on_fractional_quantity_before_writing(spark, warehouse):
    with pytest.raises(DataQualityError, match='"fractional_quantities": 1'):
        clean_orders(make_feed_df(spark, [{}, {"qty": "1.5"}]), warehouse, strict=True)
    assert not os.path.exists(warehouse.root)
