"""Predict categories and prices from product names for SKUs that lookups cannot resolve.

Each distinct product name is one example, weighted by its share of the product's lines, so all
products have equal total weight and rare name variants have little influence. SKUs ending in 0 or 5
form a holdout set, so accuracy can be evaluated directly from the output.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import matches, feature_term, words
from ledgerline.operators.cleaning import normalize_columns, parse_price
from ledgerline.operators.medians import compute_group_medians
from ledgerline.operators.repair import get_unambiguous_mapping
from ledgerline.plans.joins import join_lookup
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.rules import DEFAULT_CLEANING, EUR, RON, CleaningRules
from ledgerline.schemas import PRICE, PRICE_KEY

# Feature hashing bounds the model size without dropping any terms.
NUM_HASH_FEATURES = 2**16
_SMOOTHING = 1.0
_RIDGE_PENALTY = 0.001


def predict_categories(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING,
    num_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Return each valid SKU's `known_category`, if unambiguous, and its `predicted_category`.

    A naive Bayes model classifies each product name, and a weighted vote picks the SKU's category.
    """
    variants = _count_variants(raw_df, ["sku", "product_name", "category"], rules)
    known_categories = get_unambiguous_mapping(variants, "sku", "category").toDF(
        "sku", "known_category"
    )
    examples = _build_examples(
        variants, ["sku"], known_categories, F.lit("any product")
    )
    product_cols = ["sku", "known_category", "held_out"]
    train_df = examples.filter("known_category IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        return _with_null_prediction(
            examples, product_cols, "predicted_category", "string"
        )

    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(train_df)
    # Smoothing is added to every feature, so scale it by the fraction of features in use.
    vocab_size = train_df.select(F.explode("terms")).distinct().count()
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(
            weightCol="weight", smoothing=_SMOOTHING * min(1, vocab_size / num_features)
        ),
        IndexToString(inputCol="prediction", outputCol="vote", labels=indexer.labels),
    ]
    votes = Pipeline(stages=stages).fit(indexer.transform(train_df)).transform(examples)
    vote_totals = votes.groupBy(*product_cols, "vote").agg(
        F.sum("weight").alias("weight")
    )
    top_category = F.max(F.struct("weight", "vote"))["vote"]
    return vote_totals.groupBy(*product_cols).agg(
        top_category.alias("predicted_category")
    )


def estimate_prices(
    raw_df: DataFrame,
    currencies: Sequence[str] = (EUR, RON),
    rules: CleaningRules = DEFAULT_CLEANING,
    num_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Return the median `known_price` and the model's `estimated_price` per valid SKU and currency.

    A ridge regression on log price learns a multiplier for each word, category and currency.
    Estimates are clipped to the price range of the training data.
    """
    currency_filter = F.col("currency").isin(*currencies)
    prices = _count_variants(raw_df, [*PRICE_KEY, "unit_price"], rules).filter(
        currency_filter
    )
    prices = prices.withColumn("unit_price", parse_price(F.col("unit_price"), rules))
    medians = compute_group_medians(
        prices, PRICE_KEY, "unit_price", weight=F.col("count")
    )
    known_prices = medians.select(*PRICE_KEY, F.col("median").alias("known_price"))
    variants = _count_variants(
        raw_df, [*PRICE_KEY, "product_name", "category"], rules
    ).filter(currency_filter)
    examples = _build_examples(
        variants,
        PRICE_KEY,
        known_prices,
        feature_term("currency"),
        feature_term("category"),
    )
    product_cols = [*PRICE_KEY, "known_price", "held_out"]
    train_df = examples.filter("known_price IS NOT NULL AND NOT held_out")
    train_df = train_df.withColumn("label", F.log("known_price"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return _with_null_prediction(
            examples, product_cols, "estimated_price", "double"
        )

    if min_label == max_label:
        predictions = examples.withColumn("prediction", F.lit(min_label))
    else:
        stages = [
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            LinearRegression(
                weightCol="weight", regParam=_RIDGE_PENALTY, solver="l-bfgs", tol=1e-3
            ),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(examples)
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    estimate = F.exp(F.sum(clipped * F.col("weight")) / F.sum("weight"))
    return predictions.groupBy(*product_cols).agg(
        F.round(estimate, PRICE.scale).alias("estimated_price")
    )


def _count_variants(
    raw_df: DataFrame, columns: Sequence[str], rules: CleaningRules
) -> DataFrame:
    """Count lines per combination of `columns`, then normalize the values and keep valid SKUs."""
    counts = normalize_columns(
        add_optimizer_barrier(raw_df.groupBy(*columns).count()), rules
    )
    return add_optimizer_barrier(counts).filter(matches("sku", rules.sku_pattern))


def _build_examples(
    variants: DataFrame, keys: Sequence[str], labels: DataFrame, *extra_terms: Column
) -> DataFrame:
    """Build one weighted example per product and `terms` array, down-weighting longer names."""
    terms = F.concat(
        F.array(*extra_terms), words(F.coalesce("product_name", F.lit("")))
    )
    counts = variants.groupBy(*keys, terms.alias("terms")).agg(
        F.sum("count").alias("lines")
    )
    weighted_df = add_optimizer_barrier(counts).withColumn(
        "weight", F.col("lines") / F.size("terms")
    )
    weight_totals = weighted_df.groupBy(*keys).agg(F.sum("weight").alias("whole"))
    products = weight_totals.join(labels, list(keys), "left")
    examples = join_lookup(weighted_df, products, keys).withColumns(
        {
            "weight": F.col("weight") / F.col("whole"),
            "held_out": F.col("sku").rlike(r"[05]\z"),
        }
    )
    return materialize(examples, "examples")


def _with_null_prediction(
    examples: DataFrame, product_cols: Sequence[str], output_col: str, data_type: str
) -> DataFrame:
    return examples.select(
        *product_cols, F.lit(None).cast(data_type).alias(output_col)
    ).distinct()
