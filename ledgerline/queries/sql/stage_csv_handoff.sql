SELECT country, currency,
    count(*) AS lines,
    sum(nulls)::BIGINT AS null_cells,
    coalesce(sum(length(product_name)), 0)::BIGINT AS name_chars,
    sum(qty)::BIGINT AS total_qty,
    sum(line_total_original)::DECIMAL(28, 2) AS total_original,
    max(order_ts) AS last_order_ts
FROM {staged_null_cells}
GROUP BY ALL
