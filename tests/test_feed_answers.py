"""Test the order feed queries against hand-calculated results. All data is synthetic."""

from datetime import date

from ledgerline.queries import cleaning, ingestion
from tests.support import make_payload, make_raw_line, rows, utc

SKU, EMAIL = "SKU-EL-001", "customer1@example.com"


def test_daily_feed_health(answer):
    payloads = [
        make_payload(1, [{}, {}], fetched_at=utc(2024, 3, 1, 23, 59, 0, 900000)),
        make_payload(2, [{}], fetched_at=utc(2024, 3, 1), http_status=400),
        make_payload(3, [{}, {}], fetched_at=utc(2024, 3, 2, 0, 1)),
        make_payload(4, [], fetched_at=utc(2024, 3, 2, 0, 1, 30), http_status=399),
        make_payload(5, "[1]", fetched_at=utc(2024, 3, 2, 12)),
        make_payload(6, None, fetched_at=utc(2024, 3, 4), http_status=None),
    ]
    assert answer(ingestion.daily_feed_health, order_payloads=payloads) == rows(
        (date(2024, 3, 1), 2, 1, 0, 2, 0, None),
        (date(2024, 3, 2), 3, 0, 1, 2, 1, 119),
        (date(2024, 3, 4), 1, 1, 0, 0, 0, None),
    )


def test_order_arrival_lag_upper_bounds_are_inclusive(answer):
    timestamps = {
        "early": "2024-03-10 00:00:00.000001",
        "at once": "2024-03-10",
        "24 hours": "2024-03-09",
        "just over": "2024-03-08 23:59:59.999999",
        "168 hours": "2024-03-03",
        "later": "2024-03-02 23:59:59.999999",
        "unreadable": "soon",
        " ": "2024-03-10",
    }
    lines = [
        make_raw_line(order_id=order_id, order_ts=ts)
        for order_id, ts in timestamps.items()
    ]
    payloads = [make_payload(n, lines, fetched_at=utc(2024, n, 10)) for n in (3, 4)]
    actual = answer(ingestion.order_arrival_lag, order_payloads=payloads)
    assert actual == rows((date(2024, 3, 1), 6, 1, 2, 2, 1))


def test_recover_customer_ids(answer):
    overflow_email = "customer" + "9" * 20 + "@x"
    expected = [
        (" 12.0", EMAIL, 12, "given", False, 2),
        ("0e10000", None, 0, "given", False, 1),
        ("1e-10000", "old.customer007@x", 7, "email", True, 1),
        ("1.5", "Customer3@x", None, "none", True, 1),
        (None, overflow_email, None, "none", False, 1),
    ]
    feed = [
        make_raw_line(customer_id=row[0], customer_email=row[1])
        for row in expected + expected[:1]
    ]
    assert answer(cleaning.recover_customer_ids, order_feed=feed) == rows(*expected)


def test_sku_category_map_does_not_resolve_conflicts_by_majority(answer):
    pairs = [
        ("SKUEL001", " Toys"),
        (SKU, " "),
        ("B", "Books"),
        ("B", "Books"),
        ("B ", "books"),
    ]
    pairs += [("C", None), (" ", "Home")]
    feed = [
        make_raw_line(sku=sku, category=category, status="test")
        for sku, category in pairs
    ]
    assert answer(cleaning.sku_category_map, order_feed=feed) == rows(
        (SKU, "Toys", "stable", 1, 2, 1),
        ("B", None, "conflict", 2, 3, 0),
        ("C", None, "unknown", 0, 1, 1),
    )


def test_repair_log_lists_each_repair_once_even_on_rejected_lines(answer):
    invalid_fields = {
        "sku": "SKUEL001",
        "customer_id": "?",
        "category": " ",
        "unit_price": "-1",
    }
    feed = [
        make_raw_line(unit_price="10"),
        make_raw_line(unit_price="11"),
        make_raw_line(sku="X", unit_price="0"),
    ]
    feed += [make_raw_line(order_id="a", order_ts="junk", **invalid_fields)] * 2
    feed += [make_raw_line(order_id="t", status="test", category=None, unit_price=None)]
    assert answer(cleaning.repair_log, order_feed=feed) == rows(
        ("a", SKU, "sku", "SKUEL001", SKU),
        ("a", SKU, "customer_id", "?", "1"),
        ("a", SKU, "category", None, "Electronics"),
        ("a", SKU, "unit_price", "-1", "10.500000"),
        ("t", SKU, "category", None, "Electronics"),
    )


def test_repair_drift_splits_runs_at_midnight(answer):
    earlier_lines = [
        make_raw_line(),
        make_raw_line(category=None),
        make_raw_line(sku="N", unit_price=None, currency=None),
    ]
    earlier_lines += [
        make_raw_line(order_id=order_id, unit_price="0") for order_id in "aab"
    ]
    later_lines = [
        make_raw_line(order_id=order_id, category="Books", unit_price="201")
        for order_id in "xy"
    ]
    payloads = [
        make_payload(
            1, earlier_lines, fetched_at=utc(2024, 12, 31, 23, 59, 59, 999999)
        ),
        make_payload(
            2,
            [*later_lines, make_raw_line(order_id="z", unit_price="0")],
            fetched_at=utc(2025, 1, 1),
        ),
    ]
    assert answer(cleaning.repair_drift, order_payloads=payloads) == rows(
        ("category", SKU, "EUR", "Electronics", None, 1),
        ("unit_price", SKU, "EUR", "100.000000", "150.500000", 2),
    )


def test_partly_rejected_orders_does_not_flag_duplicates_or_test_lines(answer):
    feed = [
        make_raw_line(order_id="whole", status=status)
        for status in ("sent", "SENT", "test")
    ]
    feed += [make_raw_line(order_id="cut", qty=qty) for qty in "100"]
    feed += [make_raw_line(order_id="cut ", status=status) for status in (None, "test")]
    feed += [make_raw_line(order_id=" ", qty="0")]
    assert answer(cleaning.partly_rejected_orders, order_feed=feed) == rows(
        ("cut", 3, 2, 0, 1, "partial"), ("cut ", 2, 2, 1, 0, "lost")
    )


def test_rejected_line_value_uses_repaired_prices_and_rounds_half_even(answer):
    feed = [
        make_raw_line(),
        make_raw_line(order_ts="junk", unit_price=None, qty="3"),
        make_raw_line(qty="-1"),
    ]
    feed += [
        make_raw_line(status="test", currency=None, unit_price=price)
        for price in ("0.125", "x")
    ]
    actual = answer(cleaning.rejected_line_value, order_feed=feed)
    assert {(*row[:4], str(row[4])) for row in actual} == {
        ("invalid_date", "EUR", 1, 1, "300.00"),
        ("invalid_qty", "EUR", 1, 0, "0.00"),
        ("test", None, 2, 1, "0.12"),
    }


def test_feed_column_profile(answer):
    skus = ["b", "b", "B", "B", None, "", " ", " a", "🙂🙂 "]
    actual = answer(
        cleaning.feed_column_profile, order_feed=[{"sku": sku} for sku in skus]
    )
    assert len(actual) == 14
    assert ("sku", 1, 2, 2, 6, 3, "B", 2) in actual
    assert ("qty", 9, 0, 0, 0, None, None, 0) in actual
