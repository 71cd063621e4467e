"""Exchange rate query tests with hand-calculated expected results. All lines and rates are synthetic."""

from datetime import date
from decimal import Decimal

from ledgerline.queries import conversion
from tests.support import clean_line, make_rate, rows, utc

LOW, HIGH = Decimal("0.2"), Decimal("0.25")


def june(day: int) -> date:
    return date(2025, 6, day)


def make_ron_line(fx_date: date, amount="100", **overrides) -> dict:
    return clean_line(amount, currency="RON", fx_reference_date=fx_date) | overrides


JULY = date(2025, 7, 1)
# Covers a corrected rate, a withdrawn rate, and a rate that is not yet available.
RATES = [
    make_rate(1, june(27), "2"),
    make_rate(2, june(27), "0.2"),
    make_rate(3, june(29), "0.5"),
    make_rate(4, june(29), None),
    make_rate(5, june(30), "0.25"),
    make_rate(6, JULY, "9"),
]


def test_daily_rate_calendar_forward_fills_without_backfilling(answer):
    rates = [
        *RATES,
        make_rate(7, june(26), None),
        make_rate(8, june(15), "7"),
        make_rate(9, None, "7"),
    ]
    lines = [make_ron_line(june(26), currency="USD"), make_ron_line(JULY)]
    assert answer(
        conversion.daily_rate_calendar, staged_lines=lines, rate_feed=rates
    ) == rows(
        (june(26), None, None),
        *((june(day), LOW, june(27)) for day in (27, 28, 29)),
        (june(30), HIGH, june(30)),
        (JULY, HIGH, june(30)),
    )


def test_convert_any_currency_keeps_lines_without_a_rate(answer):
    old_rate_date = date(2020, 1, 1)
    rates = [
        make_rate(1, old_rate_date, "0.25", base_currency="USD"),
        make_rate(2, JULY, "9", base_currency="USD"),
    ]
    lines = [make_ron_line(JULY, currency=code) for code in ("EUR", "usd", None)]
    lines += [make_ron_line(JULY, "0.10", currency="USD", status="refunded")]
    result = answer(
        conversion.convert_any_currency, staged_lines=lines, currency_rates=rates
    )
    assert {(row[3], *row[6:]) for row in result} == {
        ("EUR", 1, None, 100),
        ("usd", None, None, None),
        (None, None, None, None),
        ("USD", HIGH, old_rate_date, Decimal("-0.02")),
    }


def test_stale_rate_exposure_does_not_negate_refunds(answer):
    lines = [make_ron_line(day) for day in (june(26), june(27), june(29), JULY)]
    lines += [
        make_ron_line(june(30), status="refunded"),
        make_ron_line(june(28), currency="EUR"),
    ]
    assert answer(
        conversion.stale_rate_exposure, staged_lines=lines, rate_feed=RATES
    ) == rows(
        (None, False, 1, 100, None),
        (0, False, 2, 200, 45),
        (2, False, 1, 100, 20),
        (1, True, 1, 100, 25),
    )


def test_rate_correction_impact_lists_only_dates_with_changed_rates(answer):
    lines = [make_ron_line(june(day)) for day in (26, 28, 29, 30)] + [
        make_ron_line(june(28), "30", status="refunded")
    ]
    assert answer(
        conversion.rate_correction_impact, staged_lines=lines, rate_feed=RATES
    ) == rows(
        (june(28), 2, LOW, 2, 140, 14), (june(29), Decimal("0.5"), LOW, 1, 50, 20)
    )


def test_fx_date_effect_excludes_lines_missing_either_rate(answer):
    lines = [
        make_ron_line(june(30), order_ts=utc(2025, 6, 29, 23, 59, 59)),
        make_ron_line(june(27), "40", order_ts=utc(2025, 6, 30), status="refunded"),
        make_ron_line(june(26), order_ts=utc(2025, 6, 30)),
        make_ron_line(june(30), order_ts=utc(2025, 5, 31, 23, 59)),
    ]
    assert answer(
        conversion.fx_date_effect, staged_lines=lines, rate_feed=RATES
    ) == rows((june(1), 3, 1, 17, 10, 7), (date(2025, 5, 1), 1, 1, 0, 0, 0))


def test_suspect_rate_usage_allows_two_percent_change_and_four_day_gap(answer):
    rates_by_day = {1: "1", 5: "1.02", 7: None, 10: "1.02", 11: "0.99959999"}
    rates = [
        make_rate(day, june(day), rate, base_currency="RON")
        for day, rate in rates_by_day.items()
    ]
    lines = [make_ron_line(june(day)) for day in (4, 5, 9, 9, 10)] + [
        make_ron_line(june(12), currency="USD")
    ]
    assert answer(
        conversion.suspect_rate_usage, staged_lines=lines, currency_rates=rates
    ) == rows(
        ("RON", june(5), Decimal("1.02"), 1, 5, False, 3),
        ("RON", june(11), Decimal("0.99959999"), Decimal("1.02"), None, True, 0),
    )


def test_rate_source_comparison_converts_only_lines_with_rates_in_all_sources(answer):
    result = answer(
        conversion.rate_source_comparison,
        staged_lines=[
            make_ron_line(june(27)),
            make_ron_line(june(28), "300"),
            make_ron_line(june(28), status="refunded"),
        ],
        rate_feed=RATES,
        currency_rates=[make_rate(1, june(1), "0.3", base_currency="RON")],
        rate_files=[(1, utc(2025, 6, 28), 200, "date,rate\n2025-06-28,0.19")],
    )
    assert result == rows((june(1), 3, 1, 40, 60, 38, 22))
