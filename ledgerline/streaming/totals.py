"""Streaming aggregates of converted lines. Duplicates are counted and late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import total
from ledgerline.functions.times import utc_day
from ledgerline.operators.reports import aggregate_country_revenue, rank_countries
from ledgerline.rules import DEFAULT_REPORTS, ReportRules
from ledgerline.schemas import COUNTRY_RANK_SCHEMA, CUSTOMER_KEY, create_empty_df
from ledgerline.sources import files
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.job import StreamingJob, upsert_to_table, stream_writer


def keep_customer_spend(lines: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Maintain each customer's net spend, line count and latest order timestamp."""
    spend = lines.groupBy(*CUSTOMER_KEY).agg(
        total("net_amount_eur").alias("total_spend_eur"),
        F.count("*").alias("lines"),
        F.max("order_ts").alias("last_order_ts"),
    )
    return upsert_to_table(spend, warehouse, "live_customer_spend", CUSTOMER_KEY)


def keep_daily_revenue(lines: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Maintain revenue per order day, country and category. Late lines update their order day."""
    keys = ["order_day", "country", "category"]
    revenue = (
        lines.withColumn("order_day", utc_day("order_ts"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("lines"),
            total("line_total_eur").alias("gross_eur"),
            total("net_amount_eur").alias("net_eur"),
        )
    )
    return upsert_to_table(revenue, warehouse, "live_daily_revenue", keys)


def keep_country_ranking(
    lines: DataFrame, warehouse: Warehouse, rules: ReportRules = DEFAULT_REPORTS
) -> StreamingJob:
    """Overwrite the ranking after each batch. State also retains countries below the threshold."""
    spark = warehouse.spark
    name = "live_country_ranking"

    def overwrite_ranking(revenue: DataFrame, _batch_id: int) -> None:
        warehouse.replace(name, rank_countries(revenue, rules))

    def read_ranking() -> DataFrame:
        table_exists = files.exists(spark, warehouse.table_path(name))
        return (
            warehouse.read(name, COUNTRY_RANK_SCHEMA)
            if table_exists
            else create_empty_df(spark, COUNTRY_RANK_SCHEMA)
        )

    writer = stream_writer(
        aggregate_country_revenue(lines, rules), warehouse, name, "complete"
    )
    return StreamingJob([writer.foreachBatch(overwrite_ranking)], read_ranking)
