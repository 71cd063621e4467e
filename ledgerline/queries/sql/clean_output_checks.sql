SELECT count(*) AS lines,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells,
    count(*) FILTER (unit_price = 999999) AS sentinel_prices,
    count(*) FILTER (unit_price <= 0) AS nonpositive_prices,
    count(*) FILTER (NOT regexp_full_match(sku, 'SKU-[A-Z]{2}-[0-9]{3}')) AS malformed_skus
FROM {staged_null_cells}
