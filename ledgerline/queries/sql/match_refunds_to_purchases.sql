WITH purchases AS (
    SELECT customer_id, sku, order_ts AS purchase_ts, max(line_total_eur) AS purchase_eur
    FROM booked_lines
    WHERE status <> 'refunded'
    GROUP BY ALL
)
SELECT order_id, r.customer_id, r.sku, order_ts AS refund_ts, line_total_eur AS refund_eur,
    purchase_ts, purchase_eur
FROM (FROM booked_lines WHERE status = 'refunded') AS r
ASOF LEFT JOIN purchases AS p
    ON r.customer_id = p.customer_id AND r.sku = p.sku AND order_ts >= purchase_ts
