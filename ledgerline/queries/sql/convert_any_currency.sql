WITH lines AS {dated_lines}, rates AS (FROM currency_rates WHERE rate_date <= '2025-06-30')
SELECT order_id, sku, status, currency, fx_reference_date, line_total_original, fx_rate_to_eur,
    published_on, net_amount_eur
FROM {valued_lines}
