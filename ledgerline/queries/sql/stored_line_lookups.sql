WITH recent AS (
    FROM booked_lines QUALIFY rank() OVER (ORDER BY timezone('UTC', order_ts)::DATE DESC) = 1
), shown AS (
    SELECT order_id, customer_id, order_ts, sku, country, category, net_amount_eur FROM booked_lines
)
SELECT 'customer' AS lookup, * FROM shown WHERE customer_id IN (SELECT customer_id FROM recent)
UNION ALL
SELECT 'order', * FROM shown WHERE order_id IN (SELECT order_id FROM recent)
UNION ALL
SELECT 'country_category', * FROM shown WHERE country = 'DE' AND category = 'Books'
