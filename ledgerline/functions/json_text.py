"""Strict, lossless parsing of JSON bodies with `from_json`.

On its own, `from_json` ignores content after the first value and reformats unquoted numbers when
reading them as strings (`1.50` becomes `1.5`, and long numbers lose precision). To prevent this, a
left-to-right pass first tags every string and number: `"text"` becomes `"|text"` and `1.50` becomes
`"1.50|"`. Tagging is reversible for any input and does not affect validity. It also leaves no
untagged strings, so the body cannot collide with the sentinel appended to detect trailing content.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from ledgerline.schemas import TEXT, build_schema

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_STRING = rf'"(?<!\\")({_CHARACTERS})"'
# Match numbers only in value positions; quoting others could make malformed JSON valid.
_NUMBER = r"(?<![^\s:,\[])(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+(?:[,\]}]|\z))"
_PROTECTED = rf'(")\|({_CHARACTERS}")|"([^|"]++)\|"'
_END = "end"


def is_well_formed(body: Column) -> Column:
    """Return true if the body is exactly one JSON value, meaning the sentinel is parsed next."""
    values = _parse_with_trailer(body, f'"{_END}"', ArrayType(TEXT))
    return F.slice(values, 2, 2).eqNullSafe(F.array(F.lit(_END)))


def element_count(body: Column) -> Column:
    """Return the length of a well-formed JSON array."""
    return F.json_array_length(_protect(body))


def parse_records(body: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` from each object for `field_text`; null unless given an array of objects."""
    keys = [f"|{name}" for name in fields]
    return _parse_objects(body, build_schema(**dict.fromkeys(keys, TEXT)), keys[0])


def tagged_objects(body: Column) -> Column:
    """Parse objects as maps for `untag` and `json_type`; null unless given an array of objects."""
    return _parse_objects(body, MapType(TEXT, TEXT), _END)


def field_text(record: Column, name: str) -> Column:
    """Extract a field from a parsed record, with strings unescaped and other values as JSON text.

    Numbers keep their original format at any depth. Whitespace between nested tokens is removed.
    """
    value = record[f"|{name}"]
    return (
        F.when(value.startswith("|"), F.substr(value, F.lit(2)))
        .when(value.endswith("|"), F.substring_index(value, "|", 1))
        .otherwise(F.regexp_replace(value, _PROTECTED, "$1$2$3"))
    )


def last_members(tagged_object: Column) -> Column:
    """Return an object's `(key, value)` entries, keeping the last entry for duplicate keys."""
    keys = F.map_keys(tagged_object)
    entries = F.map_entries(tagged_object)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def untag(key: Column) -> Column:
    """Remove the tag prefix to restore the original key."""
    return F.substr(key, F.lit(2))


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type name of a tagged value."""
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char == "|", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_objects(body: Column, element_type: DataType, trailer_key: str) -> Column:
    parsed = _parse_with_trailer(
        body, f'[{{"{trailer_key}":"{_END}"}}]', ArrayType(ArrayType(element_type))
    )

    def extract_if_valid(values: Column) -> Column:
        objects = F.get(values, 0)
        trailer = F.get(F.get(values, 1), 0)[trailer_key]
        is_complete = (F.array_size(values) == 2) & (trailer == _END)
        return F.when(is_complete & F.forall(objects, F.isnotnull), objects)

    # Bind the result to a lambda variable so the body is parsed once, not once per reference.
    return F.get(F.transform(F.array(parsed), extract_if_valid), 0)


def _protect(body: Column) -> Column:
    return F.regexp_replace(body, f"{_STRING}|{_NUMBER}", '"$2|$1"')


def _parse_with_trailer(body: Column, trailer: str, schema: ArrayType) -> Column:
    wrapped = F.concat(F.lit("["), _protect(body), F.lit(f",{trailer}]"))
    return F.from_json(wrapped, schema, _STANDARD_JSON)
