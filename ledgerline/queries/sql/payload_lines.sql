-- The order fields of each accepted record, as text.
SELECT payload_id, line_no, fetched_at,
    record ->> 'order_id' AS order_id,
    record ->> 'customer_id' AS customer_id,
    record ->> 'customer_email' AS customer_email,
    record ->> 'order_ts' AS order_ts,
    record ->> 'status' AS status,
    record ->> 'channel' AS channel,
    record ->> 'sku' AS sku,
    record ->> 'product_name' AS product_name,
    record ->> 'category' AS category,
    record ->> 'qty' AS qty,
    record ->> 'unit_price' AS unit_price,
    record ->> 'currency' AS currency,
    record ->> 'country' AS country,
    record ->> 'fx_reference_date' AS fx_reference_date
FROM {payload_records}
