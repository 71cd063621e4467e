"""Parse numbers from dirty strings. Invalid and out-of-range values become null and never raise.

Spark's casts alone are not enough: they accept `NaN`, `12d` and non-ASCII digits, reject `12.0` as
an integer, and incur exception overhead on every failure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.text import matches, strip

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?"
_SHORT_INTEGER = "[0-9]{1,18}+"
_SHORT_DECIMAL = _SHORT_INTEGER + r"(?:\.[0-9]{1,18}+)?+"
_DECIMAL_OVERFLOW_THRESHOLD = 1e40


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding half-up to the scale of `decimal_type`."""
    stripped = strip(text)
    numeric_text = F.when(matches(text, _SHORT_DECIMAL), text).when(
        matches(stripped, _NUMBER), _guard_extreme_magnitude(stripped)
    )
    return numeric_text.try_cast(decimal_type)


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer: `12.0` and `1.2e1` return 12, and `1.5` returns null."""
    stripped = strip(text)
    return F.when(matches(text, _SHORT_INTEGER), text.try_cast("long")).when(
        matches(stripped, _NUMBER) & ~_has_fraction(stripped),
        _guard_extreme_magnitude(stripped).try_cast("decimal(38,0)").try_cast("long"),
    )


def magnitude(text: Column) -> Column:
    """Return the approximate absolute value of a numeric string as a double."""
    stripped = strip(text)
    return F.when(matches(stripped, _NUMBER), F.abs(stripped.try_cast("double")))


def is_fractional(text: Column) -> Column:
    """Return true for a non-integer number, and false for any other string or null."""
    stripped = strip(text)
    return F.when(matches(stripped, _NUMBER), _has_fraction(stripped)).otherwise(False)


def _has_fraction(numeric_text: Column) -> Column:
    """Check for a non-zero fractional part by counting digits, which is exact at any length."""
    up_to_last_non_zero = F.regexp_extract(numeric_text, r"\A[+-]?([0-9.]*[1-9])", 1)
    digit_count = F.length(F.replace(up_to_last_non_zero, F.lit(".")))
    integer_digit_count = F.length(
        F.regexp_extract(numeric_text, r"\A[+-]?([0-9]*)", 1)
    )
    exponent = F.regexp_substr(numeric_text, F.lit("(?<=[eE]).+")).try_cast("double")
    return digit_count > F.greatest(
        integer_digit_count + F.zeroifnull(exponent), F.lit(0)
    )


def _guard_extreme_magnitude(numeric_text: Column) -> Column:
    """Return "0" for zero or underflow, null for overflow, and the input unchanged otherwise.

    The check uses a double, which is fast for any exponent, whereas rescaling a decimal like
    1e-99999999 would stall the task.
    """
    abs_value = F.abs(numeric_text.try_cast("double"))
    return F.when(abs_value < 1 / _DECIMAL_OVERFLOW_THRESHOLD, "0").when(
        abs_value < _DECIMAL_OVERFLOW_THRESHOLD, numeric_text
    )
