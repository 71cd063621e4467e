SELECT country, category,
    (row_number() OVER (
        PARTITION BY country, category ORDER BY sum(net_amount_eur) DESC, sku
    ))::INT AS sku_rank,
    sku,
    sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur,
    sum(if(status = 'refunded', -qty, qty))::BIGINT AS net_units
FROM booked_lines
GROUP BY country, category, sku
QUALIFY sku_rank <= 3
