"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix.

See Gustedt, "Efficient sampling of random permutations" (2008). In a uniform permutation, the row
counts sent from each source partition to each shard follow a multivariate hypergeometric
distribution, so that matrix is sampled first. Each partition permutes its rows and sends the
sampled number to each shard, and each shard permutes the rows it receives. There is one exchange,
and routing does not depend on row values, so duplicate keys or texts cannot cause skew.

Each shard's random order is split into runs, one per task, so that a single task does not have to
process a whole shard. All steps, including sampling, run as Spark SQL expressions.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import column_named
from ledgerline.plans.joins import BYTES_PER_CELL, join_lookup
from ledgerline.plans.scratch import materialize

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
# Split depths at which the matrix branches are repartitioned across more tasks.
_REPARTITION_LEVELS = (3, 6, 9)


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, adding `shard` and `slot` (consecutive from 0 within each shard).

    Shard sizes differ by at most one, with the larger shards first. Every row is preserved,
    including nulls, empty or long texts, and duplicates. Empty input gives empty output. Input
    columns named `shard` or `slot` are replaced. The result is deterministic for a given seed and
    input partitions, and is stable across repeated evaluations of the returned DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    names = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    aliased = df.select(
        *(column_named(name).alias(f"c{i}") for i, name in enumerate(names))
    )

    permuted = _permute_partitions(aliased, seed)
    counts = dict(permuted.groupBy("source").count().collect())
    sent = [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    received = [
        sum(sent) // num_shards + (i < sum(sent) % num_shards)
        for i in range(num_shards)
    ]
    matrix = communication_matrix(spark, sent, received, seed)
    routed = _route(
        permuted, matrix, num_shards, BYTES_PER_CELL * len(sent) * num_shards
    )
    return _permute_shards(routed, num_shards, seed).select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(names)), "shard", "slot"
    )


def communication_matrix(
    spark: SparkSession, sent: list[int], received: list[int], seed: int
) -> DataFrame:
    """Sample how many rows each `source` partition sends to each shard, as a `counts` array.

    The matrix has row sums `sent` and column sums `received`. The sources are bisected recursively;
    at each split, the first half's per-shard counts are sampled from the totals of both halves.
    """
    branches = spark.range(1, numPartitions=1).select(
        F.lit(0).alias("source"),
        _long_array_literal(sent).alias("sent"),
        _long_array_literal(received).alias("counts"),
    )
    for level in range((len(sent) - 1).bit_length()):
        if level in _REPARTITION_LEVELS:
            branches = branches.repartition(2**level, "source")
        branches = _split_branches(
            branches, F.xxhash64(F.lit(seed), F.lit(level), "source")
        )
    return branches.select("source", "counts")


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items in `draws` draws without replacement, determined by `seed`.

    Uses the Gumbel-max trick: log weights are accumulated from the ratios of consecutive
    probabilities, and the outcome with the highest log weight plus Gumbel noise is selected. The
    scan covers 10 standard deviations plus 30 on either side of the mean; the remaining tail
    probability is below double-precision machine epsilon.
    """
    p = good / F.greatest(good + bad, F.lit(1))
    radius = 10 * F.sqrt(F.least(draws, good + bad - draws) * p * (1 - p)) + 30
    lower = F.greatest(F.lit(0), draws - bad, F.floor(draws * p - radius))
    upper = F.least(draws, good, F.ceil(draws * p + radius))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        score = acc["weight"] - F.ln(-F.ln(uniform))
        ratio = (
            (good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (bad - draws + outcome + 1)
        )
        best = F.greatest(acc["best"], make_candidate(score, outcome))
        return make_state(acc["weight"] + F.ln(ratio), best)

    initial = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), F.lit(0).cast("long"))
    )
    return F.aggregate(F.sequence(lower, upper), initial, update_state)["best"][
        "outcome"
    ]


def _split_branches(branches: DataFrame, seed: Column) -> DataFrame:
    """Bisect each range of sources and randomly split its per-shard counts between the halves."""

    def make_state(population: Column, draws: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("urn"), draws.alias("draws"), samples.alias("taken")
        )

    def sample_count(acc: Column, good: Column) -> Column:
        bad, samples = acc["urn"] - good, acc["taken"]
        draws = acc["draws"] - F.zeroifnull(F.get(samples, F.size(samples) - 1))
        sample = hypergeometric(good, bad, draws, F.xxhash64(seed, F.size(samples)))
        return make_state(bad, draws, F.concat(samples, F.array(sample)))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def make_branch(source: Column, sent: Column, counts: Column) -> Column:
        return F.struct(
            source.alias("source"), sent.alias("sent"), counts.alias("counts")
        )

    mid = F.shiftright(F.size("sent") + 1, 1)
    left = F.slice("sent", 1, mid)
    right = F.slice("sent", mid + 1, mid)
    initial = make_state(
        sum_array(F.col("sent")), sum_array(left), F.array().cast("array<long>")
    )
    remaining = F.zip_with("counts", "taken", lambda total, sample: total - sample)
    children = F.array(
        make_branch(F.col("source"), left, F.col("taken")),
        make_branch(F.col("source") + mid, right, remaining),
    )
    sampled = branches.withColumn(
        "taken", F.aggregate("counts", initial, sample_count)["taken"]
    )
    return sampled.select(F.inline_outer(children)).filter(F.size("sent") > 0)


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Index each partition's rows in random order, materialized so retries see the same order."""
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
    permuted = df.sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    return materialize(
        permuted.withColumns({"source": F.spark_partition_id(), "place": row_index}),
        "permuted",
    )


def _route(
    permuted: DataFrame, matrix: DataFrame, num_shards: int, matrix_bytes: int
) -> DataFrame:
    """Assign each row a `shard` by binary search over the prefix sums of its source's counts."""
    prefix_sums = F.aggregate(
        "counts",
        F.array(F.lit(0).cast("long")),
        lambda acc, count: F.concat(acc, F.array(F.element_at(acc, -1) + count)),
    )
    lookup = materialize(matrix.select("source", prefix_sums.alias("starts")), "matrix")
    routed = join_lookup(permuted, lookup, ["source"], max_bytes=matrix_bytes)
    routed = routed.withColumn("shard", F.lit(0))
    for bit in reversed(range(num_shards.bit_length())):
        probe = F.col("shard") + 2**bit
        can_advance = F.get("starts", probe) <= F.col("place")
        routed = routed.withColumn(
            "shard", F.when(can_advance, probe).otherwise(F.col("shard"))
        )
    return routed.drop("starts")


def _permute_shards(routed: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Repartition the rows and assign each a `slot` in a new random permutation of its shard."""
    num_partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = ceil(num_partitions / num_shards)
    row_hash = F.xxhash64(F.lit(seed), "source", "place")
    df = routed.withColumn(
        "run", (F.col("shard") * runs + F.pmod(row_hash, runs)).cast("int")
    )
    run_sizes = dict(df.groupBy("run").count().collect())
    run_offsets = []
    for first_run in range(0, num_shards * runs, runs):
        preceding_sizes = (
            run_sizes.get(run, 0) for run in range(first_run, first_run + runs - 1)
        )
        run_offsets += accumulate(preceding_sizes, initial=0)
    row_num = F.row_number().over(
        Window.partitionBy("run").orderBy(row_hash, "source", "place")
    )
    shuffled = df.repartitionById(num_shards * runs, F.col("run"))
    return shuffled.withColumn(
        "slot", _long_array_literal(run_offsets)[F.col("run")] + row_num - 1
    )


def _long_array_literal(values: list[int]) -> Column:
    """Build a constant array from one string literal, since a plan node per value would be slow."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
