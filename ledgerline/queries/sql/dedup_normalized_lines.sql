SELECT
    CASE WHEN trim(order_id, blanks) <> '' THEN order_id END AS order_id,
    CASE WHEN trim(customer_id, blanks) <> '' THEN customer_id END AS customer_id,
    nullif(trim(customer_email, blanks), '') AS customer_email,
    CASE WHEN trim(order_ts, blanks) <> '' THEN order_ts END AS order_ts,
    lower(nullif(trim(status, blanks), '')) AS status,
    lower(nullif(trim(channel, blanks), '')) AS channel,
    nullif(trim(sku, blanks), '') AS sku,
    nullif(trim(product_name, blanks), '') AS product_name,
    nullif(trim(category, blanks), '') AS category,
    CASE WHEN trim(qty, blanks) <> '' THEN qty END AS qty,
    CASE WHEN trim(unit_price, blanks) <> '' THEN unit_price END AS unit_price,
    upper(nullif(trim(currency, blanks), '')) AS currency,
    upper(nullif(trim(country, blanks), '')) AS country,
    CASE WHEN trim(fx_reference_date, blanks) <> '' THEN fx_reference_date END AS fx_reference_date,
    count(*) AS copies
FROM (SELECT *, {white_space} AS blanks FROM order_feed)
GROUP BY ALL
