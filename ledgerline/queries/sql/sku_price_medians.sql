SELECT new_sku AS sku, currency, median_price,
    count(own_price) AS valid_prices,
    count(*) - count(own_price) AS invalid_prices
FROM {judged_lines}
WHERE screened_out IS NULL AND new_sku IS NOT NULL AND currency IS NOT NULL
GROUP BY new_sku, currency, median_price
