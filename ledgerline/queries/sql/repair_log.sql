WITH judged AS {judged_lines}
SELECT order_id, new_sku AS sku, 'sku' AS field, judged.sku AS old_value, new_sku AS new_value
FROM judged WHERE new_sku <> judged.sku
UNION ALL
SELECT order_id, new_sku, 'customer_id', customer_id, new_customer_id::VARCHAR
FROM judged WHERE id_missing AND new_customer_id IS NOT NULL
UNION ALL
SELECT order_id, new_sku, 'category', category, new_category
FROM judged WHERE category IS NULL AND new_category IS NOT NULL
UNION ALL
SELECT order_id, new_sku, 'unit_price', unit_price, new_price::VARCHAR
FROM judged WHERE needs_price AND new_price <> 999999
