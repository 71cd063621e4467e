WITH winners AS (
    FROM currency_rates
    WHERE base_currency IS NOT NULL AND rate_date <= '2025-06-30'
    QUALIFY seq = max(seq) OVER (PARTITION BY base_currency, rate_date)
), compared AS (
    SELECT base_currency, rate_date, rate,
        lag(rate) OVER by_date AS previous_rate,
        (lead(rate_date) OVER by_date - rate_date)::INT AS days_to_next,
        coalesce(abs(rate - previous_rate) > 0.02 * abs(previous_rate), false) AS jump
    FROM winners
    WHERE rate IS NOT NULL
    WINDOW by_date AS (PARTITION BY base_currency ORDER BY rate_date)
)
SELECT *, (
    SELECT count(*)
    FROM staged_lines
    WHERE currency = base_currency AND fx_reference_date >= rate_date
        AND (days_to_next IS NULL OR fx_reference_date < rate_date + days_to_next)
) AS lines
FROM compared
WHERE jump OR days_to_next > 4
