WITH order_feed AS {payload_lines}, arrivals AS (
    SELECT min(fetched_at) AS arrival,
        (epoch_us(min(fetched_at)) - epoch_us(min(parsed))) / 3600e6 AS hours
    FROM order_feed JOIN {parse_order_times} ON field = 'order_ts' AND raw_text = order_ts
    WHERE parsed IS NOT NULL AND trim(order_id, {white_space}) <> ''
    GROUP BY order_id
)
SELECT date_trunc('month', timezone('UTC', arrival))::DATE AS arrival_month,
    count(*) AS orders,
    count(*) FILTER (hours < 0) AS early,
    count(*) FILTER (hours BETWEEN 0 AND 24) AS within_day,
    count(*) FILTER (hours > 24 AND hours <= 168) AS within_week,
    count(*) FILTER (hours > 168) AS later
FROM arrivals
GROUP BY ALL
