WITH fractions AS (FROM {number_readings} WHERE fractional)
SELECT count(*) FILTER (customer_id IN (SELECT text FROM fractions)) AS fractional_customer_ids,
    count(*) FILTER (
        qty IN (SELECT text FROM fractions WHERE number > 0)
        AND status <> 'test' AND new_price <> 999999
        AND new_order_ts IS NOT NULL AND new_fx_date IS NOT NULL AND new_customer_id IS NOT NULL
        AND new_category IS NOT NULL AND sku IS NOT NULL AND customer_email IS NOT NULL
    ) AS fractional_quantities
FROM {judged_lines}
