"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerline import ConversionRules
from ledgerline.jobs.publish import filter_by_keys, publish_lines
from ledgerline.operators.cleaning import clean_lines
from ledgerline.operators.conversion import convert_to_eur
from ledgerline.operators.reports import country_ranking
from ledgerline.plans.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    join_with_size_estimate,
)
from ledgerline.sources.tables import read_input


@pytest.fixture
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def final_plan(configure, capsys):
    """Provide a function that executes a query and returns its final physical plan.

    Automatic broadcast joins are disabled, so any broadcast comes from a hint in the library.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})

    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def test_cleaning_shuffles_intact_lines_only_for_deduplication(
    spark, data, configure, final_plan
):
    configure({BROADCAST_LIMIT_SETTING: 0})
    plan = final_plan(clean_lines(read_input(spark, data, "order_feed")))
    assert len(re.findall(r"- Exchange hashpartitioning\(order_id", plan)) == 1
    assert re.search(r"ReusedExchange .* hashpartitioning\(order_id", plan)
    plan_above_dedup_shuffle = plan[: plan.index("hashpartitioning(order_id")]
    assert (
        "Union" in plan_above_dedup_shuffle and "Join" not in plan_above_dedup_shuffle
    )
    assert plan_above_dedup_shuffle.count("Exchange") == 1
    assert "Python" not in plan


def test_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, data, configure, capsys
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    clean_lines(read_input(spark, data, "order_feed")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_small_delta_does_not_shuffle_stored_table(spark, warehouse, final_plan):
    table = warehouse.incremental("numbers", ["id"])
    table.merge("all", spark.range(10_000))
    table.merge("few", spark.range(5))
    stored_side, _ = final_plan(table.read()).split("BroadcastExchange")
    assert "Exchange" not in stored_side and "FileScan" in stored_side


def test_conversion_shuffles_rates_but_not_lines(spark, data, final_plan):
    lines_df = read_input(spark, data, "staged_lines")
    rates_df = read_input(spark, data, "rate_feed")
    plan = final_plan(
        convert_to_eur(lines_df, rates_df, ConversionRules(date(2025, 6, 30)))
    )
    line_side, rate_side = plan.split("BroadcastExchange")
    assert "Exchange" not in line_side and "staged_lines" in line_side
    assert "GreaterThanOrEqual(rate_date" in rate_side


def test_country_ranking_prunes_columns_and_pushes_down_category_filter(
    spark, data, final_plan
):
    plan = final_plan(country_ranking(read_input(spark, data, "booked_lines")))
    assert "In(category, [Books,Electronics])" in plan
    assert "struct<category:string,country:string,net_amount_eur:decimal(18,2)>" in plan


def test_lookup_keys_are_pushed_down_to_parquet_scan(
    spark, data, warehouse, final_plan
):
    stored_df = publish_lines(read_input(spark, data, "booked_lines"), warehouse).rows
    plan = final_plan(
        filter_by_keys(stored_df, spark.range(1001, 1002).toDF("customer_id"))
    )
    assert "EqualTo(customer_id,1001)" in plan


def test_lookups_skip_most_rows_for_small_and_large_key_sets(
    spark, warehouse, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": 500}
    )
    lines_df = spark.range(200_000).selectExpr(
        "if(id % 5 = 0, 'DE', 'RO') AS country",
        "'Books' AS category",
        "'SKU-BK-001' AS sku",
        "pmod(xxhash64(id DIV 2), 50000) AS customer_id",
        "format_string('o%06d', id DIV 2) AS order_id",
    )
    stored_df = publish_lines(lines_df, warehouse).rows
    assert len(stored_df.inputFiles()) == 8
    for count in (3, 3000):
        ids_df = spark.range(count).union(spark.range(1000 + count, 1000 + 2 * count))
        for key_expr in ("id AS customer_id", "format_string('o%06d', id) AS order_id"):
            keys_df = ids_df.selectExpr(key_expr)
            matched_df = filter_by_keys(stored_df, keys_df)
            assert (
                len(matched_df.collect())
                == lines_df.join(keys_df, keys_df.columns).count()
            )
            scan = (
                matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            assert 0 < scan.metrics().apply("numOutputRows").value() < 80_000


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, final_plan):
    configure({BROADCAST_LIMIT_SETTING: 10_000})
    df = spark.range(1000)
    assert "Broadcast" in final_plan(
        join_with_size_estimate(df, spark.range(100), ["id"], "inner")
    )
    assert "Broadcast" not in final_plan(
        join_with_size_estimate(df, spark.range(1000), ["id"], "inner")
    )


def test_shuffled_lookup_join_splits_skewed_partition(spark, configure, final_plan):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    ids_df = spark.range(0, 60_000, numPartitions=16)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "uuid() AS text")
    totals_df = skewed_df.groupBy("key").agg(F.count("*").alias("lines"))
    assert "skew=true" in final_plan(join_lookup(skewed_df, totals_df, ["key"]))
