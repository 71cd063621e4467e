"""Test approximate aggregates against exact results and evaluate models on held-out data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.analytics.prices import approx_median_prices
from ledgerline.analytics.profiling import find_heavy_hitters
from ledgerline.functions.text import WHITE_SPACE
from ledgerline.models.forecast import backtest_category_revenue
from ledgerline.models.products import estimate_prices, predict_categories
from ledgerline.models.refunds import score_refund_risk
from ledgerline.models.segments import segment_customers
from ledgerline.queries import cleaning, predictions, quality
from ledgerline.schemas import CLEAN_LINE_SCHEMA, CONVERTED_LINE_SCHEMA, RAW_LINE_SCHEMA
from tests.support import (
    count_rows_by_value,
    make_booked_line,
    clean_line,
    make_df,
    make_raw_line,
    records,
    run_sql,
    utc,
)

VALID_PRODUCTS_SQL = f"""
    FROM (
        SELECT nullif(trim(COLUMNS(['sku', 'category']), '{WHITE_SPACE}'), ''),
            upper(trim(currency, '{WHITE_SPACE}')) AS currency,
            try_cast(trim(unit_price, '{WHITE_SPACE}') AS DECIMAL(18, 6)) AS price
        FROM order_feed
    )
    WHERE regexp_full_match(sku, 'SKU-[A-Z]{{2}}-[0-9]{{3}}')
"""


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.1")


def exact(data_dir: str, query: str) -> dict:
    """Run a DuckDB query and return its last column keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def is_near_quantile(
    estimate, sorted_values: list, quantile: float, tolerance: float
) -> bool:
    count = len(sorted_values)
    min_rank = max(1, math.floor((quantile - tolerance) * count))
    max_rank = min(count, math.ceil((quantile + tolerance) * count) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_medians_are_within_one_percent_rank_error(spark, data):
    prices = exact(
        data,
        """SELECT sku, currency, list(unit_price ORDER BY unit_price) FROM staged_lines
        WHERE currency IS NOT NULL AND unit_price > 0 AND unit_price <> 999999 GROUP BY ALL""",
    )
    medians = quality.approx_price_medians(spark, data).collect()
    assert {row[:2]: row.valid_prices for row in medians} == {
        k: len(v) for k, v in prices.items()
    }
    assert all(
        is_near_quantile(row.median_price, prices[row[:2]], 0.5, 0.01)
        for row in medians
    )


@pytest.mark.parametrize("price", ["123456789012.345678", "999999999999.999999"])
def test_approx_median_of_equal_prices_preserves_decimal_precision(spark, price):
    lines_df = make_df(spark, [clean_line()] * 3, CLEAN_LINE_SCHEMA)
    lines_df = lines_df.withColumn("unit_price", F.lit(price).cast("decimal(18,6)"))
    assert str(approx_median_prices(lines_df).first().median_price) == price


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data):
    expected = exact(
        data,
        """SELECT name, value, count(*) AS lines
        FROM (UNPIVOT order_feed ON customer_id, customer_email, sku) GROUP BY ALL
        HAVING lines * 100 >= (SELECT count(*) FROM order_feed)""",
    )
    assert {
        row[:2]: row[2] for row in cleaning.approx_hot_keys(spark, data).collect()
    } == expected


def test_finds_hot_key_among_nulls_and_unique_values(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id) END AS key"
    )
    assert count_rows_by_value(
        find_heavy_hitters(spark.range(50_000).selectExpr(key_expr), ["key"])
    ) == {("key", "hot", 500): 1}


def test_category_predictions_meet_holdout_accuracy_threshold(spark, data):
    skus = predictions.predict_missing_categories(spark, data).toPandas()
    holdout = skus[skus.held_out & skus.known_category.notna()]
    assert skus.sku.is_unique and len(holdout) >= 100
    known_categories = exact(
        data,
        f"""SELECT sku, if(count(DISTINCT category) = 1, min(category), NULL)
        FROM ({VALID_PRODUCTS_SQL}) GROUP BY ALL""",
    )
    assert dict(zip(zip(skus.sku), skus.known_category)) == known_categories
    assert skus.predicted_category.isin(
        skus.known_category[~skus.held_out].dropna()
    ).all()
    assert (holdout.predicted_category == holdout.known_category).mean() >= 0.75


def test_price_estimates_meet_holdout_error_threshold(spark, data):
    prices = predictions.estimate_unresolved_prices(spark, data).toPandas()
    holdout = prices[prices.held_out & prices.known_price.notna()]
    assert np.isfinite(np.log(prices.estimated_price)).all() and len(holdout) >= 100
    known_prices = exact(
        data,
        f"""SELECT sku, currency, median(price) FILTER (price > 0 AND price <> 999999)
        FROM ({VALID_PRODUCTS_SQL}) WHERE currency IN ('EUR', 'RON') GROUP BY ALL""",
    )
    assert (
        dict(zip(zip(prices.sku, prices.currency), prices.known_price)) == known_prices
    )
    abs_log_error = np.log(
        holdout.estimated_price / holdout.known_price.astype(float)
    ).abs()
    assert (abs_log_error <= math.log(1.35)).mean() >= 0.5


def test_models_exclude_holdout_from_training_and_handle_null_product_names(spark):
    holdout_line = make_raw_line(sku="SKU-BK-005", category="Books", unit_price="7")
    null_name_line = make_raw_line(
        sku="SKU-BK-002", category=None, unit_price=None, product_name=None
    )
    feed_df = make_df(
        spark, [make_raw_line(), holdout_line, null_name_line], RAW_LINE_SCHEMA
    )
    assert count_rows_by_value(predict_categories(feed_df), "predicted_category") == {
        ("Electronics",): 3
    }
    estimates = [row.estimated_price for row in estimate_prices(feed_df).collect()]
    assert estimates == pytest.approx([100] * 3)

    no_training_data_df = make_df(
        spark, [holdout_line, null_name_line], RAW_LINE_SCHEMA
    )
    assert count_rows_by_value(
        predict_categories(no_training_data_df), "predicted_category"
    ) == {(None,): 2}
    assert count_rows_by_value(
        estimate_prices(no_training_data_df), "estimated_price"
    ) == {(None,): 2}


def test_refund_scores_meet_auc_and_calibration_thresholds(spark, data):
    scores = predictions.refund_risk_scores(spark, data).toPandas()
    num_positive = scores.is_refund.sum()
    num_negative = (~scores.is_refund).sum()
    holdout_sql = "FROM booked_lines WHERE order_ts >= '2023-01-01'"
    counts = exact(
        data, f"SELECT status = 'refunded', count(*) {holdout_sql} GROUP BY ALL"
    )
    assert counts == {(True,): num_positive, (False,): num_negative}
    rank_sum = scores.refund_probability.rank()[scores.is_refund].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.65
    assert scores.refund_probability.mean() == pytest.approx(
        scores.is_refund.mean(), abs=0.03
    )


def test_refund_scores_avoid_label_leakage_and_handle_unseen_values(spark):
    training_lines = [
        make_booked_line(order_ts=utc(2022, 1, 1), status=s)
        for s in ("refunded", "a", "b", "c")
    ]
    holdout_lines = [
        make_booked_line(),
        make_booked_line(status="refunded"),
        make_booked_line("0", country=None, qty=-1),
    ]
    scored_df = score_refund_risk(
        make_df(spark, training_lines + holdout_lines, CONVERTED_LINE_SCHEMA),
        date(2023, 1, 1),
    )
    scores = [row.refund_probability for row in scored_df.collect()]
    assert scores == pytest.approx([0.25] * 3, abs=0.01)


def test_segments_are_compact(spark, data):
    customers = predictions.customer_segments(spark, data).toPandas()
    expected_rfm = exact(
        data,
        """SELECT customer_id, (max(max(order_ts)) OVER ())::DATE - max(order_ts)::DATE,
            count(DISTINCT order_id), sum(net_amount_eur)
        FROM booked_lines GROUP BY customer_id""",
    )
    assert {
        row[:3]: row[3] for row in customers.itertuples(index=False)
    } == expected_rfm
    features = np.log1p(
        customers[["recency_days", "orders", "net_eur"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= (features**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("customers", [1, 3])
def test_customers_with_identical_features_share_a_segment(spark, customers):
    lines_df = make_df(
        spark,
        [make_booked_line(customer_id=n) for n in range(customers)],
        CONVERTED_LINE_SCHEMA,
    )
    assert list(
        count_rows_by_value(segment_customers(lines_df).drop("customer_id"))
    ) == [(0, 1, 100, 0)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data):
    forecasts = predictions.forecast_category_revenue(spark, data).toPandas()
    actual = forecasts.actual_eur.astype(float)
    baseline = forecasts.baseline_eur.astype(float)
    assert (forecasts.groupby("category").size() == 28).all()
    assert (forecasts.forecast_eur - actual).abs().mean() < (
        baseline - actual
    ).abs().mean()


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    def make_sale(day: int, amount: int, **changes) -> dict:
        return make_booked_line(
            str(amount), order_ts=utc(2024, 1, 1) + timedelta(days=day), **changes
        )

    training_lines = [
        make_sale(day, 10 * (day % 7)) for day in range(70) if day % 7
    ] + [make_sale(69, 9000)]
    holdout_lines = [make_sale(97, 777), make_sale(80, 5, category="New")]
    forecasts = records(
        backtest_category_revenue(
            make_df(spark, training_lines + holdout_lines, CONVERTED_LINE_SCHEMA)
        )
    )
    forecasts.sort(key=lambda row: row["order_day"])
    assert [row["forecast_eur"] for row in forecasts] == pytest.approx(
        [0, 10, 20, 30, 40, 50, 60] * 4
    )
    assert [row["baseline_eur"] for row in forecasts] == [
        0,
        10,
        20,
        30,
        40,
        50,
        9060,
    ] * 4
    assert [row["actual_eur"] for row in forecasts] == [0] * 27 + [777]


def test_forecast_weights_full_history_by_half_life(spark):
    def make_daily_sales(day: int) -> list[dict]:
        books_amount = 10 if day < 500 else 50
        order_ts = utc(2022, 1, 1) + timedelta(days=day)
        amounts = {"Books": books_amount, "Home": 100 - books_amount}
        return [
            make_booked_line(str(amount), category=category, order_ts=order_ts)
            for category, amount in amounts.items()
        ]

    lines_df = make_df(
        spark,
        [line for day in range(560) for line in make_daily_sales(day)],
        CONVERTED_LINE_SCHEMA,
    )
    for half_life, expected_level in ((14, 50), (1000, 10)):
        forecast_df = backtest_category_revenue(
            lines_df, level_half_life_days=half_life
        )
        assert count_rows_by_value(
            forecast_df.filter("category = 'Books'"), "forecast_eur"
        ) == {(expected_level,): 28}


def test_category_model_retains_rare_words_in_large_vocabulary(spark):
    common_words = " ".join(f"w{i}" for i in range(2**18 + 1))
    lines = [
        make_raw_line(sku=f"SKU-EL-00{i}", product_name=common_words) for i in (1, 2)
    ]
    lines += [make_raw_line(sku="SKU-BK-001", product_name="atlas", category="Books")]
    lines += [make_raw_line(sku="SKU-BK-005", product_name="atlas", category=None)]
    predictions_df = predict_categories(make_df(spark, lines, RAW_LINE_SCHEMA)).filter(
        "held_out"
    )
    assert count_rows_by_value(predictions_df, "predicted_category") == {("Books",): 1}


def test_refund_model_retains_rare_values_in_high_cardinality_features(spark):
    training_fields = {"order_ts": utc(2022, 1, 1)}
    lines = [
        make_booked_line(country=f"C{n // 2}", qty=1 + n % 2 * 9, **training_fields)
        for n in range(8400)
    ]
    lines += [
        make_booked_line(country="rare", status="refunded", **training_fields)
    ] * 100
    lines += [make_booked_line(country="rare"), make_booked_line(country="unseen")]
    scored_df = score_refund_risk(
        make_df(spark, lines, CONVERTED_LINE_SCHEMA), date(2023, 1, 1)
    )
    scores = {row.country: row.refund_probability for row in scored_df.collect()}
    assert scores["rare"] > 5 * scores["unseen"]
