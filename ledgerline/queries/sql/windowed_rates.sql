-- The RON rates from ten days before the first staged line to the last one.
SELECT *, 'RON' AS base_currency
FROM rate_feed
WHERE rate_date >= (SELECT min(fx_reference_date) - 10 FROM staged_lines)
    AND rate_date <= (SELECT max(fx_reference_date) FROM staged_lines)
