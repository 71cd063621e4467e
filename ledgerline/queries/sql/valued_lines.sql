-- The table `lines`, valued on its `rate_day` at the table `rates`, in which the highest seq wins.
WITH winners AS (
    FROM rates
    QUALIFY seq = max(seq) OVER (PARTITION BY base_currency, rate_date)
), rated AS (
    SELECT lines.* EXCLUDE (rate_day),
        if(currency = 'EUR', 1, rate)::DECIMAL(18, 8) AS fx_rate_to_eur,
        if(currency = 'EUR', NULL, rate_date) AS published_on
    FROM lines
    ASOF LEFT JOIN (FROM winners WHERE rate IS NOT NULL AND rate_date IS NOT NULL)
        ON currency = base_currency AND rate_day >= rate_date
)
SELECT * EXCLUDE (exact),
    -- Half-even: a tie beyond an even cent goes back towards zero.
    (round(exact, 2) - if(abs(exact) % 0.02 = 0.005, sign(exact) * 0.01, 0))::DECIMAL(18, 2)
        AS line_total_eur,
    if(status = 'refunded', -line_total_eur, line_total_eur) AS net_amount_eur
FROM (SELECT *, line_total_original::DECIMAL(20, 2) * fx_rate_to_eur AS exact FROM rated)
