"""Jobs that update stored tables incrementally. Merges are idempotent per batch ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import gross_eur, signed, total
from ledgerline.operators.conversion import (
    convert_to_eur,
    converted_lines,
    with_eur_amounts,
)
from ledgerline.operators.deliveries import has_order_id, get_newer_deliveries
from ledgerline.operators.rates import build_calendar_for_lines
from ledgerline.operators.reports import customer_spend
from ledgerline.plans.joins import (
    join_lookup,
    join_with_size_estimate,
    estimate_size_bytes,
)
from ledgerline.plans.scratch import materialize, release_materialized
from ledgerline.plans.sharing import run_concurrently
from ledgerline.rules import ConversionRules
from ledgerline.schemas import (
    CUSTOMER_KEY,
    DELIVERED_LINE_SCHEMA,
    LONG,
    TEXT,
    TOTAL,
    build_schema,
)
from ledgerline.sources.payloads import extract_payload_lines
from ledgerline.sources.warehouse import Warehouse


class CurrentOrders:
    """The latest delivery of each order, as the source resends refunded, edited or reduced ones."""

    def __init__(self, warehouse: Warehouse):
        self._orders = warehouse.incremental("current_orders", ["order_id"])
        self._set_aside = warehouse.incremental("lines_without_order")

    def merge(self, batch_id: str, payloads: DataFrame) -> None:
        """Upsert deliveries newer than the stored ones. Batches may arrive out of order."""
        if self._orders.holds(batch_id) and self._set_aside.holds(batch_id):
            return
        lines = materialize(extract_payload_lines(payloads), "deliveries")
        updates = get_newer_deliveries(lines.filter(has_order_id()), self.read())
        run_concurrently(
            payloads.sparkSession,
            lambda: self._orders.merge(batch_id, updates),
            lambda: self._set_aside.merge(batch_id, lines.filter(~has_order_id())),
        )
        release_materialized(lines)

    def read(self) -> DataFrame:
        """Return the lines of each order's latest delivery."""
        return self._orders.read(DELIVERED_LINE_SCHEMA)

    def read_set_aside(self) -> DataFrame:
        """Return the lines that arrived without an order ID."""
        return self._set_aside.read(DELIVERED_LINE_SCHEMA)


class RunningSpend:
    """Spend per customer, aggregated incrementally without rescanning historical lines."""

    _SCHEMA = build_schema(
        customer_id=LONG,
        customer_email=TEXT,
        previous_spend_eur=TOTAL,
        total_spend_eur=TOTAL,
        new_lines=LONG,
    )

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.incremental("running_customer_spend", CUSTOMER_KEY)

    def open(self, history: DataFrame) -> None:
        """Initialize the totals from the historical converted lines."""
        initial_totals = customer_spend(history).withColumns(
            {
                "previous_spend_eur": F.col("total_spend_eur"),
                "new_lines": F.lit(0).cast(LONG),
            }
        )
        self._table.merge("opening", initial_totals)

    def merge(self, batch_id: str, converted: DataFrame) -> None:
        """Add newly converted lines to the totals, upserting only the affected customers."""
        batch_totals = converted.groupBy(*CUSTOMER_KEY).agg(
            total("net_amount_eur").alias("total_spend_eur"),
            F.count("*").alias("new_lines"),
        )
        if self._table.holds(batch_id):
            return
        batch_totals = materialize(batch_totals, "spend")
        keys = batch_totals.select(*CUSTOMER_KEY)
        size_bytes = estimate_size_bytes(keys)
        existing = join_lookup(
            self.read(), keys, CUSTOMER_KEY, "left_semi", max_bytes=size_bytes
        )
        by_customer = batch_totals.unionByName(
            existing, allowMissingColumns=True
        ).groupBy(*CUSTOMER_KEY)
        updated = by_customer.agg(
            F.max("previous_spend_eur").alias("previous_spend_eur"),
            total("total_spend_eur").alias("total_spend_eur"),
            F.sum("new_lines").alias("new_lines"),
        )
        self._table.merge(batch_id, updated)
        release_materialized(batch_totals)

    def read(self) -> DataFrame:
        """Return each customer's initial total, current total and number of lines added."""
        return self._table.read(self._SCHEMA)


class RestatedLines:
    """Converted lines that are restated when the rate for their FX date is published or corrected.

    All lines with the same currency and FX date share one rate, so they are replaced as a group.
    This requires no line-level key and preserves duplicate lines.
    """

    _DAY_KEY = ("currency", "fx_reference_date")

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.incremental("restated_lines", self._DAY_KEY)

    def open(
        self, clean_lines: DataFrame, published: DataFrame, rules: ConversionRules
    ) -> None:
        """Convert the lines to EUR and store them as the initial load."""
        self._table.merge("opening", convert_to_eur(clean_lines, published, rules))

    def restate(
        self,
        batch_id: str,
        clean_lines: DataFrame,
        published: DataFrame,
        rules: ConversionRules,
    ) -> DataFrame:
        """Rewrite the dates whose rate was added, changed or withdrawn, and return their lines.

        The result also has `old_rate` and `old_net_eur`. Old and new values are null when the
        corresponding rate is missing.
        """
        is_quote_currency = F.col("currency") == rules.currency
        stored_by_day = self.read().filter(is_quote_currency).groupBy(*self._DAY_KEY)
        old_rates = stored_by_day.agg(F.max("fx_rate_to_eur").alias("old_rate"))
        reconverted = with_eur_amounts(
            clean_lines.filter(is_quote_currency),
            build_calendar_for_lines(clean_lines, published, rules),
        )
        joined = join_with_size_estimate(
            reconverted.drop("published_on"), old_rates, self._DAY_KEY
        )
        changed = materialize(
            joined.filter("NOT fx_rate_to_eur <=> old_rate"), "restated"
        )
        self._table.merge(batch_id, changed.drop("old_rate"))
        return changed.withColumn("old_net_eur", signed(gross_eur(F.col("old_rate"))))

    def read(self) -> DataFrame:
        """Return the lines that have a rate, converted at its latest revision."""
        return converted_lines(self._table.read())
