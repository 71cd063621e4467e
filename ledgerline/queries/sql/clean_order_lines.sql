SELECT order_id, new_customer_id AS customer_id, customer_email, new_order_ts AS order_ts, status,
    channel, new_sku AS sku, product_name, new_category AS category, new_qty AS qty,
    new_price AS unit_price, currency, country, new_fx_date AS fx_reference_date,
    -- Half-even: a tie above an even cent goes back down.
    (round(exact, 2) - if(exact % 0.02 = 0.005, 0.01, 0))::DECIMAL(18, 2) AS line_total_original
FROM (SELECT *, new_qty * new_price::DECIMAL(38, 6) AS exact FROM {judged_lines})
WHERE reason IS NULL
