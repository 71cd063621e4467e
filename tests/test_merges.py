"""Test tables that are updated incrementally in batches."""

from collections import Counter
from datetime import date

from ledgerline import ConversionRules
from ledgerline.jobs.merge import CurrentOrders, RestatedLines, RunningSpend
from ledgerline.operators.conversion import convert_to_eur
from ledgerline.schemas import (
    CLEAN_LINE_SCHEMA,
    CONVERTED_LINE_SCHEMA,
    ORDER_PAYLOAD_SCHEMA,
    PUBLISHED_RATE_SCHEMA,
)
from ledgerline.sources.batches import split_into_range_batches, split_into_hash_batches
from tests.support import (
    count_rows_by_value,
    make_booked_line,
    clean_line,
    make_df,
    make_payload,
    make_rate,
    make_raw_line,
    utc,
)


def test_merge_replaces_only_older_deliveries(spark, warehouse):
    def merge_payload(
        batch_id: str, payload_id: int, day: int, order_ids: list
    ) -> None:
        lines = [make_raw_line(order_id=order_id) for order_id in order_ids]
        payload = make_payload(payload_id, lines, fetched_at=utc(2024, 3, day))
        orders.merge(batch_id, make_df(spark, [payload], ORDER_PAYLOAD_SCHEMA))

    orders = CurrentOrders(warehouse)
    merge_payload("first", 1, 2, ["a", "a", "a", "b", " "])
    merge_payload("shortened", 2, 3, ["a", "a"])
    merge_payload("late", 3, 1, ["a", "b", "c"])
    merge_payload("first", 1, 2, ["a", "a", "a", "b", " "])
    merge_payload("shortened-under-another-name", 2, 3, ["a", "a"])

    assert count_rows_by_value(orders.read(), "order_id", "payload_id") == {
        ("a", 2): 2,
        ("b", 1): 1,
        ("c", 3): 1,
    }
    assert count_rows_by_value(orders.read_set_aside(), "payload_id", "line_no") == {
        (1, 5): 1
    }


def test_running_spend_merge_is_idempotent_per_batch(spark, warehouse):
    def make_lines_df(*rows):
        return make_df(spark, rows, CONVERTED_LINE_SCHEMA)

    spend = RunningSpend(warehouse)
    spend.open(
        make_lines_df(make_booked_line("10"), make_booked_line("7", customer_id=2))
    )
    for _ in range(2):
        spend.merge(
            "monday",
            make_lines_df(
                make_booked_line("5"),
                make_booked_line("5"),
                make_booked_line(customer_id=3),
            ),
        )
    spend.merge(
        "tuesday", make_lines_df(make_booked_line(customer_id=3, status="refunded"))
    )
    totals = count_rows_by_value(spend.read().drop("customer_email"))
    assert totals == Counter([(1, 10, 20, 2), (2, 7, 7, 0), (3, None, 0, 2)])


def test_restatement_matches_full_conversion(spark, warehouse):
    fx_dates = [date(2024, 3, day) for day in (1, 6, 6, 9)]
    rows = [
        clean_line(),
        *(clean_line(currency="RON", fx_reference_date=day) for day in fx_dates),
    ]
    lines_df = make_df(spark, rows, CLEAN_LINE_SCHEMA)
    published_rates = [
        make_rate(1, date(2024, 3, 5), "0.2"),
        make_rate(2, date(2024, 3, 8), "0.3"),
    ]
    table = RestatedLines(warehouse)
    table.open(
        lines_df,
        make_df(spark, published_rates, PUBLISHED_RATE_SCHEMA),
        ConversionRules(date(2024, 3, 2)),
    )

    def restate_and_verify(today: int) -> Counter:
        rates_df = make_df(spark, published_rates, PUBLISHED_RATE_SCHEMA)
        rules = ConversionRules(date(2024, 3, today))
        changed_df = table.restate(f"march-{today}", lines_df, rates_df, rules)
        assert count_rows_by_value(table.read()) == count_rows_by_value(
            convert_to_eur(lines_df, rates_df, rules)
        )
        return count_rows_by_value(changed_df, "old_net_eur", "net_amount_eur")

    assert restate_and_verify(today=5) == {(None, 20): 3}
    assert restate_and_verify(today=8) == {(20, 30): 1}
    assert restate_and_verify(today=9) == {}
    published_rates.append(make_rate(3, date(2024, 3, 5), None))
    assert restate_and_verify(today=10) == {(20, None): 2}


def test_batches_are_balanced_with_single_date_or_outlier_id(spark):
    lines_df = make_df(
        spark,
        [clean_line(order_id=f"o{index}") for index in range(300)],
        CLEAN_LINE_SCHEMA,
    )
    sizes = [
        batch_df.count() for batch_df in split_into_hash_batches(lines_df, 3).values()
    ]
    assert sum(sizes) == 300 and len(sizes) == 3 and min(sizes) > 70
    ids_df = spark.range(299).union(spark.range(10**15, 10**15 + 1))
    assert [
        batch_df.count()
        for batch_df in split_into_range_batches(ids_df, ids_df.id, 3).values()
    ] == [100] * 3
