"""Parse free-form timestamps with month names, weekdays, ordinals, 12-hour times and zone names.

Input is normalized to a standard format and passed to the regular parsers, so invalid dates and
times are rejected in the same way. Nothing is inferred: input with an incomplete date or an
unrecognized word parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import WHITE_SPACE, remap
from ledgerline.functions.times import parse_day, parse_instant

_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_NUMBERS = {
    alias: str(number)
    for number, name in enumerate(_MONTHS, start=1)
    for alias in (name, name[:3])
} | {"sept": "9"}
# Time zone abbreviations with an unambiguous UTC offset.
_ZONE_OFFSETS = {
    "z": "+00:00",
    "utc": "+00:00",
    "gmt": "+00:00",
    "wet": "+00:00",
    "west": "+01:00",
    "cet": "+01:00",
    "cest": "+02:00",
    "eet": "+02:00",
    "eest": "+03:00",
}

_WEEKDAY = r"\b(?:(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tues?|wed|thu|thurs?|fri|sat|sun)\b\.?"
_REWRITES = (
    (rf"{_WEEKDAY}|\b(?:at|of|on|the)\b|(?<=\d)(?:st|nd|rd|th)\b|,", " "),
    (f"[{WHITE_SPACE}]+", " "),
    (r"\A | \z", ""),
    (r"(?<=\d) ?([ap])\.?m\b\.?", " $1m"),
    # Move a leading time after the date.
    (r"\A(\d\d?(?:(?::\d\d){1,2}(?: [ap]m)?| [ap]m)) (.+)", "$2 $1"),
    # Normalize dates to year-month-day; the month may still be a name.
    (r"\A(\d\d?)[-/. ]*([a-z]{3,9})[-/. ]*(\d{4})", "$3-$2-$1"),
    (r"\A([a-z]{3,9})[-/. ]*(\d\d?)[-/. ]+(\d{4})", "$3-$1-$2"),
    (r"\A(\d{4})[-/. ]+([a-z]{3,9}|\d\d?)[-/. ]+(\d\d?)\.?", "$1-$2-$3"),
    (r"\A(\d{4})(\d\d)(\d\d)t(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6"),
)
_PARTS = (
    r"(?s)\A(?:(?<head>\d+[-/.])(?<month>\d\d?|[a-z]+)(?<tail>[-/.]\d+)"
    r"(?:[t ](?<hour>\d\d?)(?=:| [ap]m)(?<rest>(?::\d\d){0,2}(?:\.\d+)?)(?: (?<half>[ap])m)?"
    r"(?: ?(?:(?:utc|gmt)?(?<sign>[+-])(?<hours>\d\d?):?(?<minutes>\d\d)?|(?<zone>[a-z]+)))?)?"
    r"\z|.*)"
)
_PART_NAMES = (
    "head",
    "month",
    "tail",
    "hour",
    "rest",
    "half",
    "sign",
    "hours",
    "minutes",
    "zone",
)


def parse_free_form_instant(text: Column) -> Column:
    """The instant in a text such as `Friday, 1st of March 2024 at 3:05 p.m. CET`, or null."""
    return F.get(F.transform(_normalize_timestamp_text(text), parse_instant), 0)


def parse_free_form_day(text: Column) -> Column:
    """Parse a free-form date without time zone conversion; null if invalid."""
    return F.get(F.transform(_normalize_timestamp_text(text), parse_day), 0)


def _normalize_timestamp_text(text: Column) -> Column:
    """Return normalized text in a one-element array so lambdas reuse it without recomputation."""
    text = F.lower(text)
    for pattern, replacement in _REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    delimited = F.regexp_replace(
        text, _PARTS, ",".join("${" + name + "}" for name in _PART_NAMES)
    )
    return F.transform(F.array(F.split(delimited, ",")), _assemble_timestamp_text)


def _assemble_timestamp_text(values: Column) -> Column:
    parts = {name: values[index] for index, name in enumerate(_PART_NAMES)}
    date_text = F.concat(
        parts["head"], remap(parts["month"], _MONTH_NUMBERS), parts["tail"]
    )
    hour = parts["hour"].try_cast("int")
    hour_of_day = F.when(parts["half"] == "", hour).when(
        hour.between(1, 12), hour % 12 + F.when(parts["half"] == "p", 12).otherwise(0)
    )
    minutes_seconds = F.when(parts["rest"] == "", ":00").otherwise(parts["rest"])
    offset = F.concat(
        parts["sign"],
        F.lpad(parts["hours"], 2, "0"),
        F.lit(":"),
        F.lpad(parts["minutes"], 2, "0"),
    )
    zone = F.when(parts["sign"] != "", offset).otherwise(
        remap(parts["zone"], _ZONE_OFFSETS)
    )
    timestamp_text = F.concat(
        date_text, F.lit(" "), hour_of_day.cast("string"), minutes_seconds, zone
    )
    return F.when(parts["hour"] == "", date_text).otherwise(timestamp_text)
