SELECT *,
    (sum(net_eur) OVER (
        PARTITION BY country ORDER BY order_day RANGE INTERVAL 6 DAYS PRECEDING
    ))::DECIMAL(28, 2) AS week_net_eur,
    (sum(net_eur) OVER (
        PARTITION BY country, year(order_day) ORDER BY order_day
    ))::DECIMAL(28, 2) AS year_net_eur
FROM (
    SELECT country, order_day, sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur
    FROM {booked_days}
    GROUP BY ALL
)
