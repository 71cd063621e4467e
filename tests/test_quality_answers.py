"""Test the data quality queries against hand-calculated results. All data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from ledgerline.queries import quality
from tests.support import make_booked_line, clean_line, rows, utc

SKU, TIME = "SKU-EL-001", utc(2024, 3, 1, 10)


def test_booked_amount_checks_expect_half_even_rounding(answer):
    lines = [
        make_booked_line(amount, unit_price=Decimal("0.125"))
        for amount in ("0.12", "0.13")
    ]
    lines += [make_booked_line(status="refunded", net_amount_eur=Decimal(100))] * 3
    lines += [
        make_booked_line(fx_rate_to_eur=Decimal(2), currency=code)
        for code in ("EUR", "RON")
    ]
    actual = answer(quality.booked_amount_checks, booked_lines=lines)
    assert actual == rows((date(2024, 3, 1), 7, 1, 2, 3, 1))


def test_malformed_sku_suggestions_rank_by_edit_distance_then_frequency(answer):
    skus = [SKU, "SKU-EL-002", "SKU-EL-002", "SKU-EL-003", "SKU-EL-003"]
    skus += ["sku el 001", "sku el 001", "SKU-EL-00", "SKU-XX-001x"]
    lines = [clean_line(sku=sku) for sku in skus]
    assert answer(quality.malformed_sku_suggestions, staged_lines=lines) == rows(
        ("sku el 001", 2, 3, SKU, 0),
        ("SKU-EL-00", 1, 3, "SKU-EL-002", 1),
        ("SKU-XX-001x", 1, 0, None, None),
    )


def test_price_outliers_exclude_prices_exactly_at_threshold(answer):
    prices = ["1.99", "2", "9", "11", "50", "50.01", "999999", "0"]
    lines = [*map(clean_line, prices), clean_line("5000", currency=None)]
    assert answer(quality.price_outliers, staged_lines=lines) == rows(
        ("o1", TIME, SKU, "EUR", Decimal("1.99"), 10, 6, "low"),
        ("o1", TIME, SKU, "EUR", Decimal("50.01"), 10, 6, "high"),
    )


def test_monthly_price_steps_skip_low_volume_months_and_include_exactly_ten_percent(
    answer,
):
    prices = {1: ["1", "100", "500"], 2: ["7", "7"], 3: ["110"] * 3, 4: ["120.99"] * 3}
    lines = [
        clean_line(p, order_ts=utc(2024, month, 1))
        for month in prices
        for p in prices[month]
    ]
    actual = answer(quality.monthly_price_steps, staged_lines=lines)
    assert actual == rows((SKU, "EUR", date(2024, 3, 1), 3, 110, date(2024, 1, 1), 100))


def test_inconsistent_orders_do_not_count_null_as_distinct_value(answer):
    lines = [clean_line(order_id="fine", country=country) for country in ("DE", None)]
    lines += [
        clean_line(order_id="mixed", currency=code) for code in ("EUR", "EUR", "eur")
    ]
    lines += [
        clean_line(order_id=None, customer_id=customer_id) for customer_id in (1, 2)
    ]
    assert answer(quality.inconsistent_orders, staged_lines=lines) == rows(
        ("mixed", 3, 1, 2, 1, 1)
    )


def test_surviving_duplicates_also_compare_columns_not_in_output(answer):
    lines = (
        [make_booked_line(channel=None)] * 2
        + [make_booked_line()] * 2
        + [make_booked_line(channel="store")]
    )
    lines += [make_booked_line("7", status="refunded")] * 3
    duplicate_pair_row = ("o1", 1, TIME, SKU, 100, 2, 100)
    actual = answer(quality.surviving_duplicates, booked_lines=lines)
    assert actual == rows(
        duplicate_pair_row, duplicate_pair_row, ("o1", 1, TIME, SKU, -7, 3, -14)
    )


def test_daily_volume_anomalies_exclude_exact_thresholds_and_detect_empty_days(answer):
    counts = {
        "at limit": (28, 3),
        None: (28, 4),
        "low": (84, 1),
        "silent": (28, 0),
        "new": (27, 9),
    }
    lines = [
        make_booked_line(channel=channel, order_ts=TIME + timedelta(days=day))
        for channel, daily_counts in counts.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    assert answer(quality.daily_volume_anomalies, booked_lines=lines) == rows(
        (None, date(2024, 3, 2), 4, 28, "spike"),
        ("silent", date(2024, 3, 2), 0, 28, "drop"),
    )
