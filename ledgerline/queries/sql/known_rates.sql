-- All RON rates up to the day of the conversion.
SELECT *, 'RON' AS base_currency FROM rate_feed WHERE rate_date <= '2025-06-30'
