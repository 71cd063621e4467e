"""RFM (recency, frequency, monetary) customer segmentation."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import total
from ledgerline.functions.times import day_literal, utc_day
from ledgerline.plans.scratch import materialize

RFM_COLUMNS = ("recency_days", "orders", "net_eur")


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics and k-means `segment`.

    The metrics are skewed, so they are log-transformed, then standardised to carry equal weight.
    """
    customers = lines.groupBy("customer_id").agg(
        utc_day(F.max("order_ts")).alias("last_day"),
        F.count_distinct("order_id").alias("orders"),
        total("net_amount_eur").alias("net_eur"),
    )
    customers = materialize(customers, "customers")
    latest_day = day_literal(
        customers.agg(F.max(F.unix_date("last_day"))).first()[0] or 0
    )
    log_columns = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS
    }
    features = customers.withColumn("recency_days", F.date_diff(latest_day, "last_day"))
    features = features.withColumns(log_columns)
    has_variance = (F.max(name) > F.min(name) for name in log_columns)
    if not any(features.agg(*has_variance).first()):
        return features.select("customer_id", *RFM_COLUMNS, F.lit(0).alias("segment"))

    stages = [
        VectorAssembler(inputCols=list(log_columns), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select("customer_id", *RFM_COLUMNS, "segment")
