SELECT order_id, customer_id, order_ts, sku, net_amount_eur, copies,
    (net_amount_eur * (copies - 1))::DECIMAL(28, 2) AS overstated_eur
FROM (SELECT *, count(*) AS copies FROM booked_lines GROUP BY ALL)
WHERE copies > 1
