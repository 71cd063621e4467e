SELECT order_id,
    first(line.customer_id ORDER BY order_ts, line.customer_id) AS customer_id,
    min(order_ts) AS ordered_at,
    count(*) AS lines,
    count(DISTINCT sku) AS skus,
    sum(if(status = 'refunded', 0, line_total_eur))::DECIMAL(28, 2) AS purchased_eur,
    sum(if(status = 'refunded', line_total_eur, 0))::DECIMAL(28, 2) AS refunded_eur,
    sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur,
    CASE
        WHEN NOT bool_or(status = 'refunded') THEN 'none'
        WHEN refunded_eur >= purchased_eur THEN 'full'
        ELSE 'partial'
    END AS refund_state
FROM booked_lines AS line
WHERE order_id IS NOT NULL
GROUP BY order_id
