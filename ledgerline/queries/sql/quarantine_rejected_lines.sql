SELECT order_id, customer_id, customer_email, order_ts, status, channel, sku, product_name,
    category, qty, unit_price, currency, country, fx_reference_date, reason
FROM {judged_lines}
WHERE reason IS NOT NULL
