"""Test the large-group operators against brute-force results, with rows spread over many tasks."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.baskets import find_frequent_pairs
from ledgerline.operators.clipping import sigma_clip
from ledgerline.operators.components import connected_components
from ledgerline.operators.deliveries import build_order_versions
from ledgerline.operators.medians import compute_group_medians
from ledgerline.operators.ordered import (
    RANGE_BUCKET,
    asof_join,
    assign_range_buckets,
    with_preceding_aggregates,
    with_running_totals,
)
from ledgerline.schemas import DELIVERED_LINE_SCHEMA
from tests.support import count_rows_by_value, make_df, make_raw_line, utc

pytestmark = pytest.mark.usefixtures("as_if_large")

MICRO = Decimal("0.000001")


@pytest.fixture
def dice():
    return random.Random(5)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_medians_are_exact(spark, dice):
    magnitudes = [1, 100, 10**6, 10**18 - 1]
    rows = [
        (
            dice.choice([0, dice.randint(1, 150)]),
            dice.randint(-bound // 4, bound) * MICRO,
        )
        for bound in dice.choices(magnitudes, k=1200)
    ]
    rows += dice.sample(rows, 300) + [(1, None), (999, None), (None, MICRO)]
    rows += [(998, (10**18 - 1) * MICRO), (998, (10**18 - 2) * MICRO)]

    expected = set()
    for key, values in group_by_key(row for row in rows if row[0] is not None).items():
        non_null = [value for value in values if value is not None]
        median = (
            statistics.median(non_null).quantize(MICRO, ROUND_HALF_UP)
            if non_null
            else None
        )
        expected.add((key, median, len(non_null), len(values) - len(non_null)))
    prices_df = make_df(spark, rows, "key int, price decimal(18,6)")
    assert count_rows_by_value(
        compute_group_medians(prices_df, ["key"], "price")
    ) == Counter(expected)


def test_running_totals_accumulate_across_range_buckets(spark, dice):
    rows = sorted((dice.randint(-5, 5), row_id) for row_id in range(400))
    df = make_df(spark, dice.sample(rows, len(rows)), "amount long, id int")
    measures = {"rank": F.lit(1), "sum": F.col("amount")}
    totals_df = with_running_totals(df, ["amount", "id"], measures)
    sums = accumulate(amount for amount, _ in rows)
    assert sorted(count_rows_by_value(totals_df)) == [
        (*row, n + 1, next(sums)) for n, row in enumerate(rows)
    ]


def test_hot_key_is_spread_across_range_buckets(spark):
    skewed_df = spark.range(0, 8000, numPartitions=16).select(
        F.least("id", F.lit(100)).alias("key")
    )
    bucket_sizes = count_rows_by_value(
        assign_range_buckets(skewed_df, ["key"]), RANGE_BUCKET
    )
    assert max(bucket_sizes.values()) <= 2000


def test_each_range_bucket_is_sorted_in_its_own_partition(spark):
    bucketed_df = assign_range_buckets(spark.range(8000), ["id"])
    counts_df = with_preceding_aggregates(
        bucketed_df, ["id"], sums={"before": F.lit(1)}
    )
    actual = count_rows_by_value(
        counts_df.select(
            RANGE_BUCKET, F.spark_partition_id(), F.col("id") - F.col("before")
        )
    )
    assert set(actual) == {(bucket, bucket, 0) for bucket in range(8)}


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, dice):
    def make_event() -> tuple:
        return dice.choice([0, 0, 1, 2, None, dice.randint(3, 40)]), dice.choice(
            [None, *range(40)]
        )

    left = [(*make_event(), dice.randint(0, 1)) for _ in range(300)] + [
        (0, 20, 0)
    ] * 200
    right = [(*make_event(), dice.randint(0, 9)) for _ in range(150)]

    def find_expected_match(key, time) -> tuple:
        non_null_rows = [row for row in right if None not in (key, time, *row)]
        candidates = [
            row[1:] for row in non_null_rows if row[0] == key and row[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        make_df(spark, left, "key int, asked int, tag int"),
        make_df(spark, right, "key int, offered int, value int"),
        ["key"],
        "asked",
        "offered",
    )
    assert count_rows_by_value(joined_df) == Counter(
        (*row, *find_expected_match(*row[:2])) for row in left
    )


def test_order_versions_span_multiple_range_buckets(spark, dice):
    quantities = dice.choices(["1", "1", "1", "2", None], k=200)
    lines = [
        make_raw_line(
            qty=qty,
            payload_id=payload_id,
            line_no=line_no,
            fetched_at=utc(2024, 3, 1, payload_id // 10),
        )
        for payload_id, qty in enumerate(quantities)
        for line_no in range(dice.randint(1, 2))
    ]
    starts = [
        n for n, qty in enumerate(quantities) if n == 0 or qty != quantities[n - 1]
    ]
    expected = [
        (
            version,
            start,
            utc(2024, 3, 1, end // 10) if end < 200 else None,
            1,
            end - start,
        )
        for version, (start, end) in enumerate(pairwise([*starts, 200]), start=1)
    ]
    versions_df = build_order_versions(make_df(spark, lines, DELIVERED_LINE_SCHEMA))
    assert (
        sorted(count_rows_by_value(versions_df.drop("order_id", "valid_from")))
        == expected
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark, dice):
    nodes = dice.sample(range(-500, 500), 330)
    chain = nodes[:200]
    star = nodes[200:320]
    ring = nodes[320:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(ring + ring[:1]),
    ]
    edges += [*edges[:20], (900, 900), (901, None)]
    roots_df = connected_components(make_df(spark, edges, "a long, b long"))
    components = (chain, star, ring)
    assert count_rows_by_value(roots_df) == Counter(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


@pytest.mark.parametrize("values_per_tail", [500, 3])
def test_sigma_clip_iterates_until_convergence(spark, dice, values_per_tail):
    groups = {
        "ladder": [Decimal(dice.randint(990, 1010)) for _ in range(300)]
        + [Decimal(1000 + 10**exponent) for exponent in range(2, 9)],
        "both sides": [Decimal(dice.randint(900, 1100)) for _ in range(200)]
        + [MICRO, Decimal(5000)],
        "equal and huge": [Decimal("999999999999.999999")] * 7,
        "close and huge": [Decimal(10**11)] * 50 + [10**11 + Decimal("0.001")],
        "within the slack": [Decimal(1)] * 50 + [Decimal("1.0001")],
        "single": [Decimal(3)],
    }
    expected = {}
    for name, values in groups.items():
        inliers, previous = values, None
        while inliers != previous:
            mean, threshold = statistics.mean(inliers), 3 * statistics.pstdev(
                inliers
            ) + Decimal("0.0001")
            inliers, previous = [
                value for value in inliers if abs(value - mean) <= threshold
            ], inliers
        stats = (len(inliers), len(values) - len(inliers), min(inliers), max(inliers))
        expected[name] = (*stats, pytest.approx(float(mean), rel=1e-12))

    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [(None, MICRO), ("single", None)]
    prices_df = make_df(spark, rows, "key string, price decimal(18,6)")
    clipped_df = sigma_clip(
        prices_df, ["key"], "price", values_per_tail=values_per_tail
    )
    assert {row[0]: row[1:] for row in clipped_df.collect()} == expected
    assert expected["ladder"][1] == 7


@pytest.mark.parametrize("tile_side", [256, 3])
def test_frequent_pair_counts_are_exact(spark, dice, tile_side):
    sizes = [1, 2, 2, 3, 5, 5, 25]
    baskets = [sorted(dice.sample(range(40), dice.choice(sizes))) for _ in range(60)]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for items in baskets for item in items)
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, rows, "basket int, item int"), tile_side
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert count_rows_by_value(pairs_df) == Counter(expected)


def test_large_basket_is_not_expanded_into_all_pairs(spark):
    """All 200,000 items are frequent, so a full expansion would produce 20 billion pairs."""
    items_df = spark.range(200_000).toDF("item")
    large_basket_df = items_df.select(F.lit(-1).alias("basket"), "item")
    small_baskets_df = items_df.select(F.expr("item DIV 2").alias("basket"), "item")
    assert count_rows_by_value(
        find_frequent_pairs(large_basket_df.union(small_baskets_df)), "shared"
    ) == {(2,): 100_000}
