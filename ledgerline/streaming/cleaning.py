"""Clean raw lines incrementally, with the same result as a full batch run.

Most lines are fully validated on arrival. The few that lack a category or a valid price depend on
all other lines of their product, so they are stored separately. Each batch recomputes the category
and medians of its SKUs from aggregated counts, and re-imputes earlier lines only where those have
changed. Counts, products and repaired lines are hash-partitioned by SKU, so a batch reads only the
partitions containing its products.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.cleaning import (
    CATEGORY_MISSING,
    FILTER_REASON,
    get_valid_lines,
    needs_price_imputation,
    normalize_lines,
    build_product_table,
    product_votes,
    parse_lines,
    undo_repairs,
    with_reject_reason,
    drop_raw_columns,
)
from ledgerline.operators.repair import impute_missing_values, build_lookups_from_table
from ledgerline.plans.joins import join_lookup, estimate_size_bytes
from ledgerline.plans.scratch import materialize, release_materialized
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.schemas import PRICE_KEY
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.distinct import (
    LINE_KEY,
    append_new_lines,
    distinct_lines_table,
    with_line_key,
)
from ledgerline.streaming.job import StreamingJob, stream_writer


def clean_arriving_lines(
    raw: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_CLEANING,
    sku_buckets: int = 8,
) -> StreamingJob:
    """Maintain the clean lines, re-imputing earlier lines when a category or median changes.

    `sku_buckets` cannot change after the first batch. Choose it so that each batch writes a
    reasonably sized file per bucket.
    """
    store = _CleanStore(
        warehouse, with_line_key(normalize_lines(raw, rules)), rules, sku_buckets
    )
    # Each action on a batch re-executes everything upstream of the sink, so limit that to the scan.
    writer = stream_writer(raw, warehouse, "live_clean_lines")
    return StreamingJob([writer.foreachBatch(store.apply)], store.read)


class _CleanStore:
    """Incremental cleaning tables. Each step is idempotent, so a failed batch can be retried."""

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        rules: CleaningRules,
        num_buckets: int,
    ):
        self.rules = rules
        self.schema = self._judge_alone(lines).schema
        self.arrived = distinct_lines_table(warehouse, "arrived_lines")
        create_sku_table = partial(
            warehouse.incremental, partition_by=f"pmod(xxhash64(sku), {num_buckets:d})"
        )
        self.votes = create_sku_table("product_votes", condense=_merge_product_counts)
        self.products = create_sku_table("products", PRICE_KEY)
        self.repaired = create_sku_table("repaired_lines", [LINE_KEY])

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        append_new_lines(
            self.arrived, normalize_lines(raw, self.rules), batch_id, self._judge_alone
        )
        new_lines = self.arrived.read_last_batch(self.schema)
        new_counts = product_votes(new_lines)
        self.votes.merge(batch_id, new_counts)
        products = self._products_of_last_batch(new_counts.schema)
        lookups = build_lookups_from_table(products)
        changed_products = products.filter(F.isnull("_as_before")).drop("_as_before")

        stale_lines = join_lookup(
            self.repaired.read(self.schema, self.repaired.parts_of(changed_products)),
            changed_products.select(*PRICE_KEY),
            PRICE_KEY,
            "left_semi",
            max_bytes=lookups.max_bytes,
            null_safe=True,
        )
        imputed_values = F.struct("category", "unit_price")
        reverted_lines = undo_repairs(stale_lines.withColumn("_before", imputed_values))
        new_incomplete_lines = new_lines.filter(_needs_imputation())
        lines_to_impute = new_incomplete_lines.unionByName(
            reverted_lines, allowMissingColumns=True
        )
        imputed_lines = with_reject_reason(
            impute_missing_values(lines_to_impute, lookups, self.rules), self.rules
        )
        changed_lines = imputed_lines.filter(
            ~imputed_values.eqNullSafe(F.col("_before"))
        ).drop("_before")
        self.repaired.merge(batch_id, changed_lines)
        # Merge products last so that a retried batch still detects the changes.
        self.products.merge(batch_id, changed_products)
        release_materialized(products)

    def _products_of_last_batch(self, counts_schema: StructType) -> DataFrame:
        """Recompute category and medians for the batch's SKUs; `_as_before` flags unchanged rows."""
        skus = self.votes.read_last_batch(counts_schema).select("sku").distinct()
        partitions = self.votes.parts_of_last_batch()
        size_bytes = estimate_size_bytes(skus)
        product_counts = join_lookup(
            self.votes.read(counts_schema, partitions),
            skus,
            ["sku"],
            "left_semi",
            max_bytes=size_bytes,
        )
        recomputed = build_product_table(product_counts)
        stored = self.products.read(recomputed.schema, partitions).withColumn(
            "_as_before", F.lit(True)
        )
        return materialize(
            join_lookup(recomputed, stored, recomputed.columns, null_safe=True),
            "products",
        )

    def read(self) -> DataFrame:
        finalized_lines = self.arrived.read(self.schema).filter(~_needs_imputation())
        return get_valid_lines(
            finalized_lines.unionByName(self.repaired.read(self.schema)).drop(LINE_KEY)
        )

    def _judge_alone(self, lines: DataFrame) -> DataFrame:
        return with_reject_reason(
            drop_raw_columns(parse_lines(lines, self.rules)), self.rules
        )


def _needs_imputation() -> Column:
    return needs_price_imputation() | (
        F.isnull(FILTER_REASON) & F.col(CATEGORY_MISSING)
    )


def _merge_product_counts(votes: DataFrame) -> DataFrame:
    return votes.groupBy(*votes.drop("lines").columns).agg(
        F.sum("lines").alias("lines")
    )
