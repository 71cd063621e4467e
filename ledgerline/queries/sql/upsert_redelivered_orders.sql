SELECT *
FROM {payload_lines}
WHERE trim(order_id, {white_space}) <> ''
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, payload_id DESC) = 1
