"""Exact monetary arithmetic. Line amounts are rounded half-even to cents to avoid rounding bias."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.rules import REFUNDED
from ledgerline.schemas import AMOUNT, TOTAL


def is_valid_price(price: Column, placeholders: Sequence[int]) -> Column:
    """Return true if the price is positive and not a placeholder value."""
    return (price > 0) & ~price.isin(*placeholders)


def is_refund() -> Column:
    """Return true if the line's `status` indicates a refund."""
    return F.col("status") == REFUNDED


def line_total(qty: Column, unit_price: Column) -> Column:
    """Multiply quantity by price and round to cents; null if it exceeds 16 integer digits."""
    return _to_cents(qty.cast(DecimalType(19, 0)) * unit_price)


def gross_eur(rate: Column) -> Column:
    """Convert `line_total_original` at the given rate, rounded to cents. Refunds stay positive."""
    return _to_cents(F.col("line_total_original") * rate)


def signed(value: Column) -> Column:
    """Return the value, negated for refunded lines."""
    return F.when(is_refund(), -value).otherwise(value)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def refunded_total() -> Column:
    """Return the gross EUR total of refunded lines, or 0 if there are none."""
    return sum_or_zero(F.when(is_refund(), F.col("line_total_eur")))


def _to_cents(amount: Column) -> Column:
    return F.bround(amount, 2).try_cast(AMOUNT)
