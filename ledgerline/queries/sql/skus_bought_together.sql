WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders
    FROM (
        SELECT DISTINCT order_id, sku
        FROM booked_lines
        WHERE order_id IS NOT NULL AND status <> 'refunded'
    )
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders
HAVING pair_orders > 1
