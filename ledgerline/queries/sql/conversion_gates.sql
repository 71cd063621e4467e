WITH concerned AS (
    SELECT if(currency = 'RON', 'missing_rate', 'unsupported_currency') AS gate, currency,
        fx_reference_date
    FROM {rated_lines}
    WHERE fx_rate_to_eur IS NULL
    UNION ALL
    SELECT 'empty_rate_window', NULL, fx_reference_date
    FROM staged_lines
    WHERE NOT EXISTS (FROM {windowed_rates} WHERE rate_date <= '2025-06-30')
)
SELECT gate, currency, count(*) AS lines,
    min(fx_reference_date) AS first_date,
    max(fx_reference_date) AS last_date
FROM concerned
GROUP BY ALL
