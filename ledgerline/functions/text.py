"""String helpers that handle all Unicode whitespace; Spark's `trim` removes only ASCII spaces.

Trimming a set of characters is slow, so helpers that run on every value check the boundary bytes
first and skip trimming when there is clearly no padding.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = (
        _starts_with_visible_ascii(text) & (last_byte > b" ") & (last_byte < b"\x7f")
    )
    return F.when(is_trimmed, text).otherwise(F.nullif(strip(text), F.lit("")))


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values untrimmed."""
    return F.when(_starts_with_visible_ascii(text) | (strip(text) != ""), text)


def is_missing(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return F.isnull(blank_to_null(text))


def matches(text: Column | str, pattern: str) -> Column:
    """Return true if the entire string matches; unlike `$`, a trailing newline is not ignored."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def remap(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving others unchanged."""
    if not replacements:
        return text
    lookup = F.create_map(
        *(F.lit(value) for pair in replacements.items() for value in pair)
    )
    return F.when(text.isin(*replacements), lookup[text]).otherwise(text)


def normalize_code(text: Column | str) -> Column:
    """Remove everything except ASCII letters and digits, and convert to uppercase."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def words(text: Column | str) -> Column:
    """Tokenize text in any script into distinct lowercase words and numbers."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def feature_term(name: str, value: Column | None = None) -> Column:
    """Build a model feature such as `channel=web` from `value`, defaulting to the named column."""
    return F.concat_ws(
        "=", F.lit(name), F.col(name) if value is None else value.cast("string")
    )


def digest(value: Column | str) -> Column:
    """Return the binary SHA-256 hash, used to compare long strings without shuffling them."""
    return F.unhex(F.sha2(value, 256))


def _starts_with_visible_ascii(text: Column) -> Column:
    return (text >= "!") & (text < "\x7f")
