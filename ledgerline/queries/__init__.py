"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use `out_dir`, or a temporary warehouse if it is not given.
"""

from datetime import date

# Default as-of date for currency conversion.
DEFAULT_TODAY = date(2025, 6, 30)
