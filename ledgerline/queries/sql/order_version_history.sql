WITH deliveries AS (
    SELECT order_id, payload_id, fetched_at,
        list_sort(list(DISTINCT json_array(sku, status, qty, unit_price)::VARCHAR)) AS content
    FROM {payload_lines}
    WHERE trim(order_id, {white_space}) <> ''
    GROUP BY ALL
), compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER by_time AS starts,
        count(*) OVER (by_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining
    FROM deliveries
    WINDOW by_time AS (PARTITION BY order_id ORDER BY fetched_at, payload_id)
)
SELECT order_id, (row_number() OVER by_time)::INT AS version_no, payload_id,
    fetched_at AS valid_from,
    lead(fetched_at) OVER by_time AS valid_to,
    len(content) AS distinct_lines,
    remaining - lead(remaining, 1, 0) OVER by_time AS deliveries
FROM compared
WHERE starts
WINDOW by_time AS (PARTITION BY order_id ORDER BY fetched_at, payload_id)
