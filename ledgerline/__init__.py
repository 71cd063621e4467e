"""Clean, convert, publish and analyse e-commerce order lines on Apache Spark."""

from ledgerline.errors import DataQualityError, MissingInputError, StageFailedError
from ledgerline.jobs.refresh import Input, Refresh
from ledgerline.operators.cleaning import clean_lines
from ledgerline.operators.conversion import convert_to_eur
from ledgerline.operators.reports import country_ranking, customer_spend
from ledgerline.rules import CleaningRules, ConversionRules, ReportRules
from ledgerline.session import build_session
from ledgerline.sources.warehouse import Warehouse

__all__ = [
    "CleaningRules",
    "ConversionRules",
    "DataQualityError",
    "Input",
    "MissingInputError",
    "Refresh",
    "ReportRules",
    "StageFailedError",
    "Warehouse",
    "build_session",
    "clean_lines",
    "convert_to_eur",
    "country_ranking",
    "customer_spend",
]
