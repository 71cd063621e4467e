"""Tests for warehouse tables, CSV exports and incremental tables."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline import MissingInputError, Warehouse
from ledgerline.jobs.publish import filter_by_keys, publish_lines
from ledgerline.plans.scratch import CHECKPOINT_SETTING, materialize
from ledgerline.schemas import CLEAN_LINE_SCHEMA, CONVERTED_LINE_SCHEMA
from ledgerline.sources import files
from tests.support import (
    count_rows_by_value,
    make_booked_line,
    clean_line,
    make_df,
    utc,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_round_trip_preserves_all_values(spark, warehouse):
    # Generate names from characters that CSV readers and writers often mishandle.
    rng = random.Random(2)
    alphabet = [
        *'"",\\\r\n\t #\'a😀\x00',
        "\r\n",
        "NA",
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(1500)]
    lines = [
        clean_line(order_id=name, product_name=name)
        for name in [*names, None, "x" * 100_000]
    ]
    lines += [
        clean_line("0", unit_price=Decimal("0.000001")),
        clean_line(order_ts=utc(1969, 12, 31, 23, 59, 59, 999999)),
        clean_line("-999999999999.99"),
        clean_line(order_ts=utc(1677, 9, 22), fx_reference_date=date(1677, 9, 22)),
    ]
    source_df = make_df(spark, lines, CLEAN_LINE_SCHEMA)
    warehouse.export("lines", source_df)
    assert count_rows_by_value(
        warehouse.read_export("lines", CLEAN_LINE_SCHEMA)
    ) == count_rows_by_value(source_df)


@pytest.mark.parametrize(
    ("intact", "damaged"), [(",2024-03-01,", ",soon,"), ("sku,", "code,")]
)
def test_reading_corrupt_export_raises(spark, warehouse, intact, damaged):
    warehouse.export("lines", make_df(spark, [clean_line()], CLEAN_LINE_SCHEMA))
    (part_file,) = Path(warehouse.export_path("lines")).glob("*.csv")
    part_file.with_name("part-99.csv").write_text(
        part_file.read_text().replace(intact, damaged)
    )
    with pytest.raises(Exception, match="part-99.csv"):
        warehouse.read_export("lines", CLEAN_LINE_SCHEMA).collect()


def test_reading_missing_or_partially_written_output_raises(spark, warehouse):
    with pytest.raises(MissingInputError):
        warehouse.read_export("absent", CLEAN_LINE_SCHEMA)
    with pytest.raises(Exception, match="boom"):
        warehouse.replace(
            "broken", spark.range(1).select(F.raise_error("boom").cast("int"))
        )
    with pytest.raises(MissingInputError):
        warehouse.read("broken")


def test_replace_overwrites_all_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(10))
    assert warehouse.replace("numbers", spark.range(0)).count() == 0


def test_replace_does_not_overwrite_externally_written_directory(spark, warehouse):
    spark.range(3).write.parquet(warehouse.table_path("theirs"))
    with pytest.raises(FileExistsError):
        warehouse.replace("theirs", spark.range(1))
    assert warehouse.read("theirs").count() == 3


@pytest.mark.parametrize("name", ["", "..", "a/b", "/"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.replace(name, spark.range(1))


def test_tables_rebuilt_from_sql_are_registered_in_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="shop")
    for num_rows in (10, 4):
        warehouse.replace("numbers", spark.range(num_rows))
        warehouse.replace_from_sql(
            "sums", "SELECT sum(id) AS total FROM {numbers}", ["numbers"]
        )
    assert spark.table("shop.sums").first().total == 6


def test_materialize_writes_to_session_checkpoint_directory(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_SETTING: str(tmp_path)})
    assert all(
        str(tmp_path) in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize("max_pushed_keys", [1000, 1])
def test_filter_by_keys_preserves_duplicates_without_fan_out(
    spark, warehouse, max_pushed_keys
):
    lines = [
        make_booked_line(order_id=order_id) for order_id in ("a", "a", "b", "c", None)
    ]
    published_df = publish_lines(
        make_df(spark, lines, CONVERTED_LINE_SCHEMA), warehouse
    ).rows
    keys_df = make_df(spark, [("a",), ("a",), ("b",), (None,)], "order_id string")
    assert count_rows_by_value(
        filter_by_keys(published_df, keys_df, max_pushed_keys), "order_id"
    ) == {("a",): 2, ("b",): 1}


def test_published_lines_are_range_partitioned_into_bounded_files(
    spark, warehouse, configure
):
    configure({"spark.ledgerline.taskBytes": 200_000})
    lines_df = spark.range(40_000).selectExpr(
        "'RO' AS country",
        "'Home' AS category",
        "'S' AS sku",
        "id AS customer_id",
        "id AS order_id",
    )
    rows_per_file = count_rows_by_value(
        publish_lines(lines_df, warehouse).rows, "_metadata.file_name"
    )
    assert rows_per_file.total() == 40_000 and max(rows_per_file.values()) < 4000


def test_merge_replaces_all_rows_for_matching_keys_across_compactions(spark, warehouse):
    rng, expected = random.Random(4), {}
    table = warehouse.incremental("pairs", ["key"], max_folders=3)
    for batch_id in range(8):
        rows = [
            (rng.choice([None, *"abcde"]), rng.randint(0, 1))
            for _ in range(batch_id % 4 * 2)
        ]
        assert table.merge(batch_id, make_df(spark, rows, KEY_VALUE_SCHEMA))
        expected |= {key: [row for row in rows if row[0] == key] for key, _ in rows}
        assert count_rows_by_value(table.read()) == Counter(
            row for rows in expected.values() for row in rows
        )
    assert not table.merge(1, make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA))
    active_dirs = {
        str(Path(path).parent).removeprefix("file:")
        for path in table.read().inputFiles()
    }
    assert len(active_dirs) <= 3
    assert (
        len(set(table.superseded_folders()) - active_dirs)
        == len(table.superseded_folders())
        >= 6
    )


@pytest.mark.parametrize("keys", [["id"], []])
def test_small_batches_do_not_rewrite_large_batch_or_list_history(
    spark, warehouse, monkeypatch, keys
):
    table = warehouse.incremental("numbers", keys, max_folders=3)
    table.merge("large", spark.range(100_000))
    large_batch_files = set(table.read().inputFiles())
    monkeypatch.delattr(files, "names_in")
    for batch_id in range(5):
        table.merge(batch_id, spark.range(-batch_id - 1, -batch_id, numPartitions=1))
    assert large_batch_files < set(table.read().inputFiles())
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3
    assert table.holds("large") and table.read().count() == 100_005


def test_truncated_commit_log_entry_is_ignored(spark, warehouse):
    table = warehouse.incremental("numbers")
    for batch_id in ("first", "second"):
        table.merge(batch_id, spark.range(1))
    files.write_text(spark, f"{table.folder}/log/000000002", '[2, "third"')
    files.write_text(spark, f"{table.folder}/latest", "")
    assert table.holds("second") and table.merge("third", spark.range(1))
    assert table.read().count() == 3
    with pytest.raises(ValueError, match="partitioned"):
        warehouse.incremental("numbers", partition_by="id").merge(
            "fourth", spark.range(1)
        )


def test_failed_batch_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    table = warehouse.incremental("pairs", ["key"])
    table.merge("first", make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    updates_df = make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="boom"):
        failing_df = updates_df.repartition(2).withColumn(
            "value", F.raise_error("boom").cast("int")
        )
        table.merge("second", failing_df)
    before_retry_df = table.read()
    assert table.merge("second", updates_df)
    assert (
        count_rows_by_value(before_retry_df),
        count_rows_by_value(table.read()),
    ) == ({("a", 1): 1}, {("a", 2): 1})


def test_table_without_keys_is_aggregated_on_compaction(spark, warehouse):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    table = warehouse.incremental("counts", condense=sum_by_key, max_folders=2)
    for batch_id in range(4):
        table.merge(batch_id, make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert count_rows_by_value(table.read()) == {("a", 3): 1, ("a", 1): 1}
