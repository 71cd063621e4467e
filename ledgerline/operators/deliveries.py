"""Deduplication and versioning of resent orders. A delivery is one order's lines in one payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import digest, is_missing
from ledgerline.operators.ordered import assign_range_buckets, with_preceding_aggregates
from ledgerline.plans.joins import join_lookup, estimate_size_bytes
from ledgerline.plans.sharing import add_optimizer_barrier

# A delivery starts a new order version if it differs from the previous one in these columns.
VERSIONED_COLUMNS = ("sku", "status", "qty", "unit_price")
# Sort key that orders deliveries from oldest to newest.
_RECENCY_COLUMNS = ("fetched_at", "payload_id")


def has_order_id() -> Column:
    """Return true for lines that have an order ID."""
    return ~is_missing(F.col("order_id"))


def get_newer_deliveries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the lines of each order's latest incoming delivery, if newer than any stored one.

    Eagerly estimates the size of the incoming order IDs, so small batches shuffle no stored lines.
    """
    recency = F.max(F.struct(*_RECENCY_COLUMNS))
    latest_incoming = add_optimizer_barrier(
        incoming.groupBy("order_id").agg(recency.alias("_offered"))
    )
    size_bytes = estimate_size_bytes(incoming.select("order_id"))
    matched = join_lookup(
        stored, latest_incoming, ["order_id"], "left_semi", max_bytes=size_bytes
    )
    matched = matched.select("order_id", *_RECENCY_COLUMNS)
    latest_stored = (
        add_optimizer_barrier(matched).groupBy("order_id").agg(recency.alias("_stored"))
    )
    newer_keys = (
        latest_incoming.join(latest_stored, "order_id", "left")
        .filter(F.isnull("_stored") | (F.col("_offered") > F.col("_stored")))
        .select("order_id", "_offered.payload_id")
    )
    return join_lookup(incoming, newer_keys, ["order_id", "payload_id"], "left_semi")


def build_order_versions(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of deliveries with identical content."""
    deliveries = assign_range_buckets(
        _hash_delivery_contents(lines), ["order_id", *_RECENCY_COLUMNS]
    )
    previous = {"_previous": F.struct(*_RECENCY_COLUMNS, "content")}
    has_changed = ~F.col("content").eqNullSafe(F.col("_previous.content"))
    flagged = with_preceding_aggregates(
        deliveries, _RECENCY_COLUMNS, ["order_id"], maxima=previous
    )
    flagged = flagged.withColumn("_starts", has_changed.cast("int")).drop(
        "_previous", "content"
    )
    version_starts = {"_seen": F.col("_starts")}
    with_counts = with_preceding_aggregates(
        add_optimizer_barrier(flagged),
        _RECENCY_COLUMNS,
        ["order_id"],
        sums=version_starts,
    )

    first_delivery = F.min(F.struct(*_RECENCY_COLUMNS))
    version_no = (F.col("_seen") + F.col("_starts")).cast("int").alias("version_no")
    versions = add_optimizer_barrier(
        with_counts.groupBy("order_id", version_no).agg(
            first_delivery["payload_id"].alias("payload_id"),
            first_delivery["fetched_at"].alias("valid_from"),
            F.max("distinct_lines").alias("distinct_lines"),
            F.count("*").alias("deliveries"),
        )
    )
    end_times = versions.selectExpr(
        "order_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["order_id", "version_no"], "left").select(
        "order_id",
        "version_no",
        "payload_id",
        "valid_from",
        "valid_to",
        "distinct_lines",
        "deliveries",
    )


def _hash_delivery_contents(lines: DataFrame) -> DataFrame:
    """Hash each delivery's distinct lines. The collected set is bounded by the payload size."""
    distinct_lines = F.sort_array(F.collect_set(F.struct(*VERSIONED_COLUMNS)))
    return (
        lines.filter(has_order_id())
        .groupBy("order_id", *_RECENCY_COLUMNS)
        .agg(
            digest(F.to_json(distinct_lines)).alias("content"),
            F.size(distinct_lines).cast("long").alias("distinct_lines"),
        )
    )
