WITH rates AS (
    FROM {windowed_rates}
    WHERE rate_date <= '2025-06-30'
    QUALIFY seq = max(seq) OVER (PARTITION BY rate_date)
), days AS (
    SELECT unnest(generate_series(
        min(rate_date), (SELECT max(fx_reference_date) FROM staged_lines), INTERVAL 1 DAY
    ))::DATE AS fx_reference_date
    FROM rates
)
SELECT fx_reference_date, rate AS fx_rate_to_eur, rate_date AS published_on
FROM days ASOF LEFT JOIN (FROM rates WHERE rate IS NOT NULL) ON fx_reference_date >= rate_date
