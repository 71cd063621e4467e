WITH matched AS (
    SELECT r.category, r.line_total_eur, r.order_day - p.order_day AS days
    FROM (FROM {booked_days} WHERE status = 'refunded') AS r
    ASOF LEFT JOIN (FROM {booked_days} WHERE status <> 'refunded') AS p
        ON r.customer_id = p.customer_id AND r.sku = p.sku AND r.order_ts >= p.order_ts
)
SELECT category,
    count(*) AS refunds,
    count(*) FILTER (days <= 14) AS quick,
    count(*) FILTER (days > 60) AS late,
    avg(days) AS mean_days,
    count(*) FILTER (days IS NULL) AS unmatched,
    sum(if(days IS NULL, line_total_eur, 0))::DECIMAL(28, 2) AS unmatched_eur
FROM matched
GROUP BY ALL
