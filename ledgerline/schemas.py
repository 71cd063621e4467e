"""Schemas of the tables passed between pipeline stages.

Raw line columns are all strings, so that invalid values reach the cleaning stage. Monetary columns
are decimals, so that sums are exact regardless of partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerline.errors import DataQualityError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DAY = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 6)
RATE = DecimalType(18, 8)
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate that the schema's columns exist and cast them. Extra columns pass through."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema.names if name not in actual_types]
    if missing_columns:
        raise DataQualityError(f"input lacks the columns {', '.join(missing_columns)}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df


TYPED_LINE_SCHEMA = build_schema(
    order_id=TEXT,
    customer_id=LONG,
    customer_email=TEXT,
    order_ts=TIMESTAMP,
    status=TEXT,
    channel=TEXT,
    sku=TEXT,
    product_name=TEXT,
    category=TEXT,
    qty=LONG,
    unit_price=PRICE,
    currency=TEXT,
    country=TEXT,
    fx_reference_date=DAY,
)
ORDER_COLUMNS = tuple(TYPED_LINE_SCHEMA.names)
RAW_LINE_SCHEMA = build_schema(**dict.fromkeys(ORDER_COLUMNS, TEXT))
DELIVERED_LINE_SCHEMA = build_schema(
    build_schema(payload_id=LONG, line_no=INT, fetched_at=TIMESTAMP), RAW_LINE_SCHEMA
)
CLEAN_LINE_SCHEMA = build_schema(TYPED_LINE_SCHEMA, line_total_original=AMOUNT)
CONVERTED_LINE_SCHEMA = build_schema(
    CLEAN_LINE_SCHEMA, fx_rate_to_eur=RATE, line_total_eur=AMOUNT, net_amount_eur=AMOUNT
)

ORDER_PAYLOAD_SCHEMA = build_schema(
    payload_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)
RATE_FILE_SCHEMA = build_schema(
    file_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)
PUBLISHED_RATE_SCHEMA = build_schema(seq=LONG, rate_date=DAY, rate=RATE)
CURRENCY_RATE_SCHEMA = build_schema(PUBLISHED_RATE_SCHEMA, base_currency=TEXT)

CUSTOMER_TOTAL_SCHEMA = build_schema(
    customer_id=LONG, customer_email=TEXT, total_spend_eur=TOTAL
)
COUNTRY_RANK_SCHEMA = build_schema(revenue_rank=INT, country=TEXT, revenue_eur=TOTAL)

CUSTOMER_KEY = ("customer_id", "customer_email")
PRICE_KEY = ("sku", "currency")
