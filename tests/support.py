"""Test data builders and result comparison helpers. All orders and emails are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.sources.tables import INPUT_TABLES


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_raw_line(**changes) -> dict:
    """Build a valid raw order line, then apply the given field overrides."""
    return {
        "order_id": "o1",
        "customer_id": "1",
        "customer_email": "customer1@example.com",
        "order_ts": "2024-03-01T10:00:00Z",
        "status": "completed",
        "channel": "web",
        "sku": "SKU-EL-001",
        "product_name": "Item",
        "category": "Electronics",
        "qty": "1",
        "unit_price": "100",
        "currency": "EUR",
        "country": "DE",
        "fx_reference_date": "2024-03-01",
    } | changes


def clean_line(amount="100", **changes) -> dict:
    """Build a typed order line with quantity 1 and the given amount."""
    typed_line = make_raw_line(
        customer_id=1,
        order_ts=utc(2024, 3, 1, 10),
        qty=1,
        unit_price=Decimal(amount),
        fx_reference_date=date(2024, 3, 1),
        line_total_original=Decimal(amount),
    )
    return typed_line | changes


def make_booked_line(amount="100", **changes) -> dict:
    """Build a converted order line with the given gross amount in EUR."""
    line = (
        clean_line(amount, fx_rate_to_eur=Decimal(1), line_total_eur=Decimal(amount))
        | changes
    )
    sign = -1 if line["status"] == "refunded" else 1
    return {"net_amount_eur": sign * line["line_total_eur"]} | line


def make_rate(seq: int, day: date | None, value: str | None, **extra_fields) -> dict:
    return {
        "seq": seq,
        "rate_date": day,
        "rate": value and Decimal(value),
        **extra_fields,
    }


def make_payload(payload_id: int, body, **changes) -> dict:
    """Build an HTTP 200 response record. A list body is serialized as JSON; others are unchanged."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    defaults = {
        "payload_id": payload_id,
        "fetched_at": utc(2024, 3, 2),
        "http_status": 200,
    }
    return defaults | {"body": body_text} | changes


def as_arrow(rows, schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    return spark.createDataFrame(as_arrow(rows, schema))


def write_table(path, rows, schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(rows, schema), path)
    return str(path)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return Counter(tuple(row.values()) for row in records(selected_df))


def rows(*expected: tuple) -> Counter:
    """Build a multiset of expected rows for comparison with `count_rows_by_value`."""
    return Counter(expected)


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats use a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    actual_rows, expected_rows = (
        Counter(zip(*table.select(exact_columns).to_pydict().values()))
        for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )
