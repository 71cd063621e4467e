"""Timestamp and date parsing for the feed's mixed formats, plus UTC calendar helpers.

The common formats, ISO 8601 and integer epochs, are detected and cast directly. Other formats are
validated and normalized by a single regular expression, then parsed once. Trying a list of formats
in sequence would raise and catch an exception for every failed attempt.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.numbers import magnitude
from ledgerline.functions.text import matches, strip

# The range of full days that fit in 64-bit nanosecond timestamps, so any tool can load the exports.
FIRST_DAY = date(1677, 9, 22)
LAST_DAY = date(2262, 4, 10)
# Epochs of at least this magnitude are interpreted as milliseconds, smaller ones as seconds.
MILLISECOND_EPOCHS_FROM = 100_000_000_000

MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_ISO_DAY = r"20\d\d-\d\d-\d\d"
_ISO_TIME = _ISO_DAY + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
# UTC offsets supported by Spark's built-in cast.
_ISO_ZONE = r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"

_YEAR_FIRST = r"(?<y1>\d{4})(?<s1>[-/])(?<m1>\d\d?)\k<s1>(?<d1>\d\d?)"
_MONTH_FIRST = r"(?<m2>1[0-2]|0?\d)(?<s2>[-/.])(?<d2>\d\d?)\k<s2>(?<y2>\d{4})"
_DAY_FIRST = r"(?<d3>\d\d)(?<s3>[-/.])(?<m3>\d\d?)\k<s3>(?<y3>\d{4})"
_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6}+)?)?"
_SUB_MICROSECOND_DIGITS = r"(?:(?<=\.\d{6})\d++)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ZONE = f"(?:Z|{_OFFSET})?"
_TIME = rf"(?:[T ](?<clock>{_CLOCK}){_SUB_MICROSECOND_DIGITS}{_ZONE})?"
# The final catch-all alternative leaves the groups empty, so unrecognized input fails to parse.
_TIMESTAMP_PATTERN = (
    rf"(?s)\A(?:(?:{_YEAR_FIRST}|{_MONTH_FIRST}|{_DAY_FIRST}){_TIME}\z|.*)"
)
_DATE_REPLACEMENT = "${y1}${y2}${y3}-${m1}${m2}${m3}-${d1}${d2}${d3}"
_TIMESTAMP_REPLACEMENT = _DATE_REPLACEMENT + "T${clock} UTC"
_TIMESTAMP_FORMAT = "yyyy-M-d'T'[H:mm[:ss[.SSSSSS]]] VV"
# Match non-zero digits after the first 18 significant digits, which already cover microseconds.
_SURPLUS_DIGIT = r"(?<head>(?:\A[^1-9eE]*+(?:\.?\d){18}|\G(?!\A))[.0]*+)[1-9]"


def parse_instant(text: Column) -> Column:
    """Parse a timestamp from an epoch value or a date with an optional time and offset.

    All numbers are treated as epochs, so `20240301` falls in 1970. Year-last dates are parsed
    month-first where possible. The time defaults to midnight and the zone to UTC. Any other input
    returns null.
    """
    epoch = text.try_cast("long")
    utc_text = F.concat(text, F.lit("Z"))
    micros = (
        F.when(
            matches(text, _ISO_TIME + _ISO_ZONE),
            F.unix_micros(text.try_cast("timestamp")),
        )
        .when(matches(text, r"\d{10}"), epoch * MICROS_PER_SECOND)
        .when(matches(text, r"1\d{12}"), epoch * MICROS_PER_MILLISECOND)
        .when(matches(text, _ISO_TIME), F.unix_micros(utc_text.try_cast("timestamp")))
        .otherwise(F.coalesce(_parse_epoch_micros(text), _parse_datetime_micros(text)))
    )
    min_micros = epoch_day(FIRST_DAY) * MICROS_PER_DAY
    max_micros = (epoch_day(LAST_DAY) + 1) * MICROS_PER_DAY - 1
    return F.when(micros.between(min_micros, max_micros), F.timestamp_micros(micros))


def parse_day(text: Column) -> Column:
    """Parse the date from a date or timestamp string, ignoring any offset. Epochs return null."""
    normalized = F.regexp_replace(strip(text), _TIMESTAMP_PATTERN, _DATE_REPLACEMENT)
    day = F.when(matches(text, _ISO_DAY), text).otherwise(normalized).try_cast("date")
    return F.when(day.between(day_literal(FIRST_DAY), day_literal(LAST_DAY)), day)


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def day_literal(day: date | int) -> Column:
    """Build a literal from a date or epoch day, unaffected by time zone or calendar conversion."""
    return F.date_from_unix_date(
        F.lit(epoch_day(day) if isinstance(day, date) else day)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def _parse_epoch_micros(text: Column) -> Column:
    """Parse an epoch to microseconds, first capping excess digits at 1 so rounding cannot carry."""
    abs_value = magnitude(text)
    digits = F.regexp_replace(strip(text), _SURPLUS_DIGIT, "${head}1")
    epoch = (
        F.when(abs_value < 1e-24, "0")
        .when(abs_value < 1e14, digits)
        .try_cast(DecimalType(38, 24))
    )
    # A number starting with 9 may be just below the threshold but round up to it as a double.
    threshold = (
        F.when(text.rlike(r"\A[^1-9]*+9"), 1).otherwise(0) + MILLISECOND_EPOCHS_FROM
    )
    multiplier = F.when(abs_value < threshold, MICROS_PER_SECOND).otherwise(
        MICROS_PER_MILLISECOND
    )
    return F.floor(F.floor(epoch, F.lit(6)) * multiplier).cast("long")


def _parse_datetime_micros(text: Column) -> Column:
    stripped = strip(text)
    normalized = F.regexp_replace(stripped, _TIMESTAMP_PATTERN, _TIMESTAMP_REPLACEMENT)
    local_micros = F.unix_micros(
        F.try_to_timestamp(normalized, F.lit(_TIMESTAMP_FORMAT))
    )
    offset = F.regexp_extract(F.concat(stripped, F.lit("+00:00")), _OFFSET, 0)
    offset_minutes = offset.try_cast("interval hour to minute").cast("long")
    return local_micros - offset_minutes * (60 * MICROS_PER_SECOND)
