"""Tests for cleaning rule suggestions, using a synthetic feed with injected data quality issues."""

import pytest

from ledgerline.analytics.profiling import nonstandard_timestamps
from ledgerline.analytics.rule_mining import suggest_rules
from ledgerline.schemas import RAW_LINE_SCHEMA
from tests.support import count_rows_by_value, make_df, make_raw_line, records, utc


@pytest.fixture(scope="module")
def suggestions(spark) -> list[dict]:
    def make_line(product_index: int, **overrides) -> dict:
        defaults = {
            "sku": f"SKU-EL-10{product_index}",
            "unit_price": f"{product_index + 10}.99",
        }
        return make_raw_line(**defaults | overrides)

    lines = [
        make_line(n, channel=channel)
        for n in range(5)
        for channel in ("web", "store") * 3
    ]
    lines += [
        make_line(n, unit_price=price)
        for n in range(4)
        for price in ("88888", "999999", "9.99")
    ]
    lines += [make_line(n, unit_price=f"1{n},99") for n in range(3)]
    lines += [make_line(0, qty="n/a")] * 3 + [
        make_line(1, qty="lots"),
        make_line(2, unit_price="1299"),
    ]
    lines += [make_line(1, sku="sku_el_1O1"), make_line(3, category="ELECTRONICS")]
    lines += [make_line(4, country=" ")]
    return records(suggest_rules(make_df(spark, lines, RAW_LINE_SCHEMA)))


def get_suggestions_for_rule(suggestions: list[dict], rule: str, *columns: str) -> set:
    return {
        tuple(row[name] for name in columns)
        for row in suggestions
        if row["rule"] == rule
    }


def test_recurring_invalid_or_outlier_values_are_flagged_as_placeholders(suggestions):
    assert get_suggestions_for_rule(
        suggestions, "placeholder", "field", "value", "lines", "already_known"
    ) == {
        ("qty", "n/a", 3, False),
        ("unit_price", "88888.000000", 4, False),
        ("unit_price", "999999.000000", 4, True),
    }


def test_unparseable_values_with_same_pattern_produce_format_rule(suggestions):
    assert get_suggestions_for_rule(
        suggestions, "format", "field", "value", "suggestion"
    ) == {("unit_price", "9,9", "read values like 12,99")}


def test_spelling_variants_map_to_canonical_value(suggestions):
    assert get_suggestions_for_rule(suggestions, "spelling", "value", "suggestion") == {
        ("sku_el_1O1", "SKU-EL-101"),
        ("ELECTRONICS", "Electronics"),
    }


def test_mapping_rule_must_hold_for_nearly_all_keys(suggestions):
    mappings = dict(
        get_suggestions_for_rule(suggestions, "mapping", "suggestion", "lines")
    )
    assert mappings["fill country from sku"] == 1
    assert "fill channel from sku" not in mappings


def test_fallback_parsing_applies_only_to_nonstandard_timestamps(spark):
    lines = [
        make_raw_line(order_ts=text)
        for text in ("8 Oct 2024 2:33 PM", "pending", " ", "1", None)
    ]
    assert set(
        count_rows_by_value(
            nonstandard_timestamps(make_df(spark, lines, RAW_LINE_SCHEMA))
        )
    ) == {
        ("order_ts", "8 Oct 2024 2:33 PM", utc(2024, 10, 8, 14, 33), 1, True),
        ("order_ts", "pending", None, 1, False),
    }
