"""Text normalisation and exact deduplication."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import blank_to_null, column_named, strip_to_null
from ledgerline.plans.sizing import estimate_load
from ledgerline.schemas import TEXT

_PARTITION_ID = "_task"


def normalize_text(
    df: DataFrame,
    strip_columns: Collection[str] = (),
    lower_columns: Collection[str] = (),
    upper_columns: Collection[str] = (),
) -> DataFrame:
    """Convert blanks to null in all string columns; trim, lowercase or uppercase the given ones."""

    def normalize_column(name: str) -> Column:
        text = column_named(name)
        text = strip_to_null(text) if name in strip_columns else blank_to_null(text)
        if name in lower_columns:
            return F.lower(text)
        return F.upper(text) if name in upper_columns else text

    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns({name: normalize_column(name) for name in string_columns})


def deduplicate_with_counts(
    df: DataFrame, count_col: str = "copies", together: str | None = None
) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count. Nulls compare as equal.

    Nearly all rows are distinct, so map-side aggregation would hold a task's whole input in memory
    for no benefit. Large inputs are first repartitioned into fixed-size partitions. Only heavily
    duplicated rows are aggregated before the shuffle, to keep it cheap. Sampling affects only the
    partitioning, never the counts.

    Rows with the same value in the string column `together` are co-located, unless they would fill
    a partition. Co-locating similar rows improves compression of the shuffle and downstream output.
    """
    columns = list(map(column_named, df.columns))

    def count_occurrences(subset: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            subset.groupBy(*columns, *extra_keys)
            .agg(F.count("*").alias(count_col))
            .drop(*extra_keys)
        )

    if df.isStreaming:
        return count_occurrences(df)
    full_row_hash = row_hash(df)
    partition_key = F.xxhash64(column_named(together)) if together else full_row_hash
    num_partitions, hot_keys = estimate_load(df, partition_key)
    if num_partitions == 1:
        return count_occurrences(df)
    if hot_keys and together:
        partition_key = F.when(partition_key.isin(hot_keys), full_row_hash).otherwise(
            partition_key
        )
        hot_keys = estimate_load(df, partition_key).heavy
    non_skewed = df.filter(~partition_key.isin(hot_keys)) if hot_keys else df
    repartitioned = non_skewed.withColumn(
        _PARTITION_ID, F.pmod(partition_key, num_partitions).cast("int")
    ).repartitionById(num_partitions, _PARTITION_ID)
    deduped = count_occurrences(repartitioned, _PARTITION_ID)
    return (
        deduped.union(count_occurrences(df.filter(partition_key.isin(hot_keys))))
        if hot_keys
        else deduped
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash of each row, excluding columns that contain maps, which cannot be hashed."""
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.xxhash64(F.lit(0), *map(column_named, hashable_columns))
