"""Tests for whitespace handling and number and timestamp parsing, using synthetic edge cases."""

import sys
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.free_form_times import (
    parse_free_form_day,
    parse_free_form_instant,
)
from ledgerline.functions.numbers import is_fractional, parse_decimal, parse_whole
from ledgerline.functions.text import WHITE_SPACE, blank_to_null, strip_to_null
from ledgerline.functions.times import parse_day, parse_instant, utc_day
from ledgerline.schemas import PRICE
from tests.support import make_df, records, utc

NBSP = "\N{NO-BREAK SPACE}"


def assert_parses(spark, parser, cases: dict) -> None:
    input_df = make_df(spark, [(text,) for text in cases], "text string")
    # Cover both paths: the optimizer evaluates a local relation, while shuffled data uses codegen.
    for df in (input_df, input_df.repartition(2)):
        parsed_rows = records(df.withColumn("value", parser(F.col("text"))))
        assert {row["text"]: row["value"] for row in parsed_rows} == cases


def make_unparseable_cases(*texts) -> dict:
    return dict.fromkeys([*texts, "", None])


def test_whitespace_matches_unicode_definition():
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    # Unlike Unicode, Python also treats the four information separators as whitespace.
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_matches_python_for_leading_and_trailing_characters(spark):
    boundary_chars = [
        *WHITE_SPACE,
        "",
        "a",
        "!",
        "~",
        "\x7f",
        "\x00",
        "é",
        "à",
        "😀",
        "\N{ZERO WIDTH SPACE}",
    ]
    texts = {
        left + middle + right
        for left in boundary_chars
        for right in boundary_chars
        for middle in ("", "x y")
    }
    assert_parses(
        spark, strip_to_null, {text: text.strip(WHITE_SPACE) or None for text in texts}
    )
    blank_to_null_cases = {
        text: text if text.strip(WHITE_SPACE) else None for text in texts
    }
    assert_parses(spark, blank_to_null, blank_to_null_cases)


def test_parses_integers(spark):
    valid_cases = {
        "12": 12,
        "12.0": 12,
        "12.": 12,
        "+2": 2,
        "-0": 0,
        "1.2e1": 12,
        "1200E-2": 12,
        f"{NBSP}007\n": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "1." + "0" * 60: 1,
        "0e10000": 0,
        "-0.0E-" + "9" * 400: 0,
        "1" + "0" * 10_000 + "e-10000": 1,
        "0." + "0" * 10_000 + "7e10001": 7,
    }
    invalid_cases = make_unparseable_cases(
        "1.5", "12,50", "12d", "NaN", "Infinity", "0x10", "1_000", "1 2"
    )
    invalid_cases |= make_unparseable_cases("\N{ARABIC-INDIC DIGIT THREE}", "e1", ".")
    overflow_cases = make_unparseable_cases(
        "9223372036854775808", "1e19", "1e99999999", "1." + "0" * 60 + "1"
    )
    assert_parses(spark, parse_whole, valid_cases | invalid_cases | overflow_cases)


def test_prices_round_half_up_to_six_decimal_places(spark):
    valid_cases = {
        "1.0000005": Decimal("1.000001"),
        "-1.0000005": Decimal("-1.000001"),
        "1.00000049999999999999999999999999999999999": Decimal(1),
        " .5": Decimal("0.5"),
        "13.99e0": Decimal("13.99"),
        **dict.fromkeys(
            ["1e-400", "1e-10000", "1e-99999999", "0e99999999"], Decimal(0)
        ),
        "999999999999.999999": Decimal("999999999999.999999"),
    }
    invalid_cases = make_unparseable_cases(
        "999999999999.9999995", "1e12", "€3", "104.99d", "-Infinity", "1e99999999"
    )
    assert_parses(
        spark, lambda text: parse_decimal(text, PRICE), valid_cases | invalid_cases
    )


def test_is_fractional_distinguishes_fractions_from_integers_and_invalid_input(spark):
    fractional_cases = dict.fromkeys(
        ["1.5", " -0.01", "15e-1", "1e-400", "1" * 50 + ".5"], True
    )
    fractional_cases |= dict.fromkeys(["1e-10000", "1e-" + "9" * 400], True)
    non_fractional_cases = dict.fromkeys(
        ["1", "1.50e1", "0.0", "0e-5", "1" * 50, "n/a", "1,5", None], False
    )
    assert_parses(spark, is_fractional, fractional_cases | non_fractional_cases)


def test_parses_numeric_strings_as_epoch_timestamps(spark):
    epoch_cases = {
        "1709287200": utc(2024, 3, 1, 10),
        " 1709287200": utc(2024, 3, 1, 10),
        "1709287200123": utc(2024, 3, 1, 10, 0, 0, 123000),
        "1709287200.1234569": utc(2024, 3, 1, 10, 0, 0, 123456),
        "1709287200.9999999999999999": utc(2024, 3, 1, 10, 0, 0, 999999),
        "1.709287200" + "9" * 60 + "e12": utc(2024, 3, 1, 10, 0, 0, 999999),
        "0." + "9" * 60: utc(1970, 1, 1, 0, 0, 0, 999999),
        "1.7092872e9": utc(2024, 3, 1, 10),
        "20240301": utc(1970, 8, 23, 6, 18, 21),
        "0e99999999": utc(1970, 1, 1),
        "-86400": utc(1969, 12, 31),
        "100000000000": utc(1973, 3, 3, 9, 46, 40),
        "-100000000000": utc(1966, 10, 31, 14, 13, 20),
    }
    out_of_range = make_unparseable_cases(
        "9999999999", "99999999999", "9" * 15, "9" * 19, "1e300"
    )
    out_of_range |= make_unparseable_cases("99999999999." + "9" * 30, "1e99999999")
    assert_parses(spark, parse_instant, epoch_cases | out_of_range)


def test_parses_standard_timestamp_formats(spark):
    valid_cases = {
        "2024-03-01T12:00:00+02:00": utc(2024, 3, 1, 10),
        "2024-03-01 10:00:00": utc(2024, 3, 1, 10),
        "2024-09-29 03:00:00": utc(2024, 9, 29, 3),
        "2024-03-01T06:30-03:30": utc(2024, 3, 1, 10),
        "2024-03-01T10:00:00.1234569Z": utc(2024, 3, 1, 10, 0, 0, 123456),
        "2024/3/1 9:05:07.5": utc(2024, 3, 1, 9, 5, 7, 500000),
        "03/04/2024 10:00": utc(2024, 3, 4, 10),
        "13/04/2024 10:00": utc(2024, 4, 13, 10),
        "\t5.4.2024": utc(2024, 5, 4),
        "2-29-2024": utc(2024, 2, 29),
        "1677-09-22": utc(1677, 9, 22),
        "2262-04-10 23:59:59": utc(2262, 4, 10, 23, 59, 59),
    }
    invalid_dates = make_unparseable_cases(
        "2023-02-29T10:00:00Z", "31/04/2024", "13/13/2024", "2024-00-10"
    )
    invalid_times = make_unparseable_cases(
        "2024-03-01T24:00:00Z", "2024-03-01 10:60", "2024-03-01 10:00:60"
    )
    unsupported_cases = make_unparseable_cases(
        "1677-09-21", "2262-04-11", "14:05:00", "1/2/24", "2024.03.01"
    )
    unsupported_cases |= make_unparseable_cases("8 Oct 2024")
    assert_parses(
        spark,
        parse_instant,
        valid_cases | invalid_dates | invalid_times | unsupported_cases,
    )


def test_parses_fx_date_without_timezone_conversion(spark):
    valid_cases = dict.fromkeys(
        [
            "2024-03-01",
            "2024-03-01T23:30:00-05:00",
            "3/1/2024 0:00+14:00",
            f"2024/3/1{NBSP}",
        ],
        date(2024, 3, 1),
    )
    invalid_cases = make_unparseable_cases(
        "1717200000", "2024", "2024-03", "2024-02-30", "2024-03-01 25:00"
    )
    invalid_cases |= make_unparseable_cases("0001-01-01")
    assert_parses(spark, parse_day, valid_cases | invalid_cases)


def test_timestamp_and_date_parsers_accept_same_utc_offsets(spark):
    valid_cases = {
        "2024-03-01T10:00+19:00": utc(2024, 2, 29, 15),
        "2024-03-01T10:00:00+18:30": utc(2024, 2, 29, 15, 30),
        "2024-03-01T10:00:00.5-23:59": utc(2024, 3, 2, 9, 59, 0, 500000),
        "2024-03-01 10:00-00:30": utc(2024, 3, 1, 10, 30),
    }
    invalid_offsets = ("+99:99", "+02:75", "-24:00")
    invalid_cases = make_unparseable_cases(
        *(
            f"2024-03-01T10:00{seconds}{offset}"
            for offset in invalid_offsets
            for seconds in ("", ":00")
        )
    )
    assert_parses(spark, parse_instant, valid_cases | invalid_cases)
    assert_parses(
        spark, parse_day, dict.fromkeys(valid_cases, date(2024, 3, 1)) | invalid_cases
    )


def test_utc_day_before_and_after_epoch(spark):
    epoch = date(1970, 1, 1)
    cases = {"-0.000001": date(1969, 12, 31), "0": epoch, "86399.999999": epoch}
    assert_parses(spark, lambda text: utc_day(parse_instant(text)), cases)


def test_parses_free_form_timestamps(spark):
    valid_cases = {
        "8 Oct 2024 14:33": utc(2024, 10, 8, 14, 33),
        "December 6, 2024 2:21 PM": utc(2024, 12, 6, 14, 21),
        "Jan 2, 2024 12:05 AM": utc(2024, 1, 2, 0, 5),
        "Jan 2, 2024 12pm": utc(2024, 1, 2, 12),
        "Friday, 1st of March 2024 at 3:05 p.m. CET": utc(2024, 3, 1, 14, 5),
        "Fri, 01 Mar 2024 10:00:00 +0200": utc(2024, 3, 1, 8),
        "10:30 am 01-SEP-2024": utc(2024, 9, 1, 10, 30),
        "03/04/2024 7:15 PM": utc(2024, 3, 4, 19, 15),
        "2024.03.01": utc(2024, 3, 1),
        "20240301T101500Z": utc(2024, 3, 1, 10, 15),
        "2024-03-01 10:00:00 UTC": utc(2024, 3, 1, 10),
    }
    invalid_cases = make_unparseable_cases(
        "pending", "14:05:00", "March 2024", "30 Feb 2024", "1 Smarch 2024"
    )
    invalid_times = make_unparseable_cases(
        "1 Mar 2024 13:00 pm", "1 Mar 2024 10:00 xyz"
    )
    assert_parses(
        spark, parse_free_form_instant, valid_cases | invalid_cases | invalid_times
    )
    assert_parses(
        spark, parse_free_form_day, {"1 March 2024 11:30 pm -0500": date(2024, 3, 1)}
    )
