"""The shop's business rules. Operators take them as arguments and default to these values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

EUR = "EUR"
RON = "RON"
REFUNDED = "refunded"

# Known misspelled SKUs from the order source, mapped to their correct values.
KNOWN_SKU_FIXES = {
    "SKU-FA-O03": "SKU-FA-003",
    "SKU HK 003": "SKU-HK-003",
    "SKUEL001": "SKU-EL-001",
}


@dataclass(frozen=True)
class CleaningRules:
    """Rules for normalising, repairing and rejecting order lines."""

    # Free-text columns to trim, followed by the case-insensitive columns to normalise.
    strip_columns: tuple[str, ...] = (
        "customer_email",
        "status",
        "channel",
        "sku",
        "product_name",
        "category",
        "currency",
        "country",
    )
    lower_columns: tuple[str, ...] = ("status", "channel")
    upper_columns: tuple[str, ...] = ("currency", "country")
    sku_fixes: Mapping[str, str] = field(default_factory=KNOWN_SKU_FIXES.copy)
    # Regex for a well-formed SKU. Non-matching SKUs are reported, not rejected.
    sku_pattern: str = "SKU-[A-Z]{2}-[0-9]{3}"
    # Account emails embed the customer ID; the pattern's first group captures it.
    email_id_pattern: str = "customer([0-9]+)@"
    test_status: str = "test"
    # Sentinel values that the source sends when the real price is unknown.
    placeholder_prices: tuple[int, ...] = (999999,)
    # A line that is still missing any of these after repair is incomplete.
    required_columns: tuple[str, ...] = (
        "customer_id",
        "category",
        "sku",
        "customer_email",
    )
    # Also accept dates formatted with month names or a 12-hour clock.
    free_form_times: bool = False


@dataclass(frozen=True)
class ConversionRules:
    """Rules for selecting published FX rates. `today` is explicit so that runs are reproducible."""

    today: date
    # The currency that the rate feed quotes, in EUR per unit.
    currency: str = RON
    # Days of rates to include before the earliest line, to cover weekends and holidays.
    lookback_days: int = 10


@dataclass(frozen=True)
class ReportRules:
    """Filters, limits and labels for the published tables."""

    # Countries are ranked by combined revenue in these categories, if it exceeds the threshold.
    ranked_categories: tuple[str, ...] = ("Books", "Electronics")
    revenue_threshold_eur: int = 40000
    # Row limits for the top spenders and the earliest rates that a run reports.
    top_customers: int = 15
    listed_rates: int = 20
    # Provider name recorded in the table of used rates.
    rate_provider: str = "BNR via Frankfurter"


DEFAULT_CLEANING = CleaningRules()
DEFAULT_REPORTS = ReportRules()
