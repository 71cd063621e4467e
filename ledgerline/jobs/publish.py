"""Publish the order line and FX rate tables, and look up converted lines by key."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.jobs.results import JobResult, finish_job
from ledgerline.operators.audits import null_cells
from ledgerline.operators.reports import get_booked_rates
from ledgerline.plans.joins import join_lookup, estimate_size_bytes
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sizing import estimate_load
from ledgerline.rules import DEFAULT_REPORTS, RON, ReportRules
from ledgerline.schemas import TEXT
from ledgerline.sources.warehouse import Warehouse

ORDERS_RAW = "orders_raw"
ORDERS_CLEAN = "orders_clean"
FX_RATES = "fx_rates"

MAX_PUSHDOWN_KEYS = 1000
_MAX_PUSHDOWN_RANGES = 64
_MAX_PREFIX_LENGTH = 20
_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.enabled#order_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def publish_raw(raw: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite `orders_raw` with the lines exactly as received."""
    return _build_publish_result(ORDERS_RAW, warehouse.replace(ORDERS_RAW, raw))


def publish_lines(converted: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite `orders_clean`, clustered for lookups by market, customer and order.

    Files are range-partitioned by market (country and category) and customer, then sorted by market
    and order. This enables data skipping on market and customer via file statistics, and on order
    via row group and page statistics; Bloom filters help with point lookups. The last partition
    key, `sku`, lets a very large order span partitions. The partition count is chosen so that each
    partition can be sorted in memory.
    """
    market_columns = ("country", "category")
    partition_keys = (*market_columns, "customer_id", "order_id", "sku")
    num_partitions = estimate_load(converted).tasks
    partitioned = converted.repartitionByRange(
        *((num_partitions, *partition_keys) if num_partitions > 1 else partition_keys)
    )
    clustered = partitioned.sortWithinPartitions(*market_columns, "order_id")
    return _build_publish_result(
        ORDERS_CLEAN, warehouse.replace(ORDERS_CLEAN, clustered, _BLOOM_FILTERS)
    )


def publish_rates(
    converted: DataFrame,
    warehouse: Warehouse,
    currency: str = RON,
    rules: ReportRules = DEFAULT_REPORTS,
) -> JobResult:
    """Overwrite `fx_rates` with the dates and rates at which the lines were booked."""
    booked_rates = get_booked_rates(converted, currency, rules).drop(
        "lines", "gross_eur"
    )
    return _build_publish_result(FX_RATES, warehouse.replace(FX_RATES, booked_rates))


def publish_tables(
    raw: DataFrame, converted: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite all three tables and return summary statistics for the stored data."""
    tables = {
        ORDERS_RAW: publish_raw(raw, warehouse).rows,
        ORDERS_CLEAN: publish_lines(converted, warehouse).rows,
    }
    tables[FX_RATES] = publish_rates(tables[ORDERS_CLEAN], warehouse).rows
    return describe_tables(tables)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row, column and null counts."""
    summaries = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            null_cells(df),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_pushdown_keys: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Return the rows of `df` whose key appears in the single-column DataFrame `keys`.

    Up to `max_pushdown_keys` keys are pushed down to the Parquet reader as an IN filter. Larger key
    sets use a semi join, with range predicates covering the keys pushed down instead.
    """
    (key_column,) = keys.columns
    distinct_keys = keys.dropna().distinct()
    key_values = [row[0] for row in distinct_keys.take(max_pushdown_keys + 1)]
    if len(key_values) <= max_pushdown_keys:
        return df.filter(F.col(key_column).isin(key_values))
    distinct_keys = materialize(distinct_keys, "keys")
    candidates = df.filter(_key_range_predicate(distinct_keys))
    return join_lookup(
        candidates,
        distinct_keys,
        [key_column],
        "left_semi",
        max_bytes=estimate_size_bytes(distinct_keys),
    )


def _key_range_predicate(keys: DataFrame) -> Column:
    """Build a predicate that covers all the integer or string keys with a small number of ranges.

    Keys are bucketed by bit or character prefix, using the longest prefix whose approximate
    distinct count is at most `_MAX_PUSHDOWN_RANGES`.
    """
    (field,) = keys.schema
    key = F.col(field.name)
    if field.dataType == TEXT:
        prefixes = [
            F.substring(key, 1, length) for length in range(_MAX_PREFIX_LENGTH, -1, -1)
        ]
    else:
        prefixes = [F.shiftright(key.cast("long"), bits) for bits in range(0, 64, 3)]
    counts = keys.agg(
        *(F.approx_count_distinct(prefix, 0.2) for prefix in prefixes)
    ).first()
    prefix = next(
        prefix
        for prefix, count in zip(prefixes, counts)
        if count <= _MAX_PUSHDOWN_RANGES
    )
    ranges = keys.groupBy(prefix).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (key.between(low, high) for _, low, high in ranges))


def _build_publish_result(name: str, df: DataFrame) -> JobResult:
    return finish_job(f"publish {name}", df, row_count=df.count())
