"""Predict the probability that an order line is a refund from its attributes."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import is_refund
from ledgerline.functions.text import feature_term
from ledgerline.functions.times import day_literal, utc_midnight
from ledgerline.plans.scratch import materialize

# Feature hashing bounds the model size without dropping any terms.
NUM_HASH_FEATURES = 2**14
# Regularization strength: a feature needs roughly this many lines to outweigh the penalty.
_PRIOR_LINES = 20


def score_refund_risk(
    lines: DataFrame, cutoff_date: date, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Train on lines before `cutoff_date` (UTC) and score the rest with a `refund_probability`.

    The features are category, channel, country, quantity and gross amount. Values unseen in
    training have no effect, except through hash collisions. If there is no training data, every
    line scores 0.
    """
    is_training = F.col("order_ts") < utc_midnight(day_literal(cutoff_date))
    features_df = lines.withColumns(
        {"traits": _build_feature_terms(), "is_refund": is_refund()}
    )
    # Group identical features into weighted examples so training cost does not grow with row count.
    train_df = (
        features_df.filter(is_training)
        .groupBy("traits")
        .agg(F.count("*").alias("weight"), F.count_if("is_refund").alias("refunds"))
    )
    train_df = materialize(train_df, "kinds")
    num_lines, num_refunds = train_df.agg(F.sum("weight"), F.sum("refunds")).first()

    scoring_df = features_df.filter(~is_training)
    if not num_refunds or num_refunds == num_lines:
        predictions = scoring_df.withColumn(
            "prediction", F.lit(1.0 if num_refunds else 0.0)
        )
    else:
        predictions = _fit(train_df, num_lines, num_features).transform(scoring_df)
        predictions = predictions.withColumn(
            "prediction", vector_to_array("probability")[1]
        )
    # Further digits are nondeterministic: they depend on task aggregation order during training.
    probability = F.round("prediction", 8).alias("refund_probability")
    return predictions.select(*lines.columns, "is_refund", probability)


def _fit(train_df: DataFrame, lines: int, num_features: int) -> PipelineModel:
    """Fit a logistic regression on weighted refund (positive) and non-refund (negative) rows."""
    stages = [
        HashingTF(inputCol="traits", outputCol="features", numFeatures=num_features),
        LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_LINES / lines,
            standardization=False,
            tol=0.005,
        ),
    ]
    unpivot_expr = "stack(2, 1D, refunds, 0D, weight - refunds) AS (label, weight)"
    return Pipeline(stages=stages).fit(
        train_df.selectExpr("traits", unpivot_expr).filter("weight > 0")
    )


def _build_feature_terms() -> Column:
    def build_log_bucket_term(name: str) -> Column:
        return feature_term(name, F.floor(F.log1p(F.abs(F.col(name).cast("double")))))

    return F.array(
        feature_term("category"),
        feature_term("channel"),
        feature_term("country"),
        build_log_bucket_term("qty"),
        build_log_bucket_term("line_total_eur"),
    )
