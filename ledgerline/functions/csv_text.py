"""Parse CSV stored in a string column, for payloads with varying schemas.

`from_csv` requires a fixed column order and one record per value, so it cannot parse these.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import matches

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def csv_records(body: Column) -> Column:
    """Split CSV text into records on LF or CRLF, except inside quoted cells."""
    return F.regexp_extract_all(body, F.lit(_RECORD), 1)


def csv_cells(record: Column) -> Column:
    """Split a CSV record into cells and unquote them."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)
    return F.transform(cells, _unquote)


def csv_header(body: Column) -> Column:
    """Return the cells of the first record."""
    return csv_cells(F.regexp_extract(body, _RECORD, 1))


def _unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(matches(cell, _QUOTED), unescaped).otherwise(cell)
