-- An amount is rounded right if it is under half a cent off, or just that and an even cent.
WITH errors AS (
    SELECT *,
        abs(qty * unit_price::DECIMAL(38, 6) - line_total_original) AS own_error,
        abs(line_total_original::DECIMAL(20, 2) * fx_rate_to_eur - line_total_eur) AS eur_error
    FROM {booked_days}
)
SELECT order_month,
    count(*) AS lines,
    count(*) FILTER (own_error > 0.005 OR (own_error = 0.005 AND line_total_original % 0.02 <> 0))
        AS wrong_line_totals,
    count(*) FILTER (eur_error > 0.005 OR (eur_error = 0.005 AND line_total_eur % 0.02 <> 0))
        AS wrong_eur_totals,
    count(*) FILTER (net_amount_eur <> if(status = 'refunded', -line_total_eur, line_total_eur))
        AS wrong_net_amounts,
    count(*) FILTER (currency = 'EUR' AND fx_rate_to_eur <> 1) AS wrong_eur_rates
FROM errors
GROUP BY ALL
