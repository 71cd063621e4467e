-- Net revenue per sales channel; lines without one form a channel of their own.
DROP TABLE IF EXISTS channel_revenue;

CREATE TABLE channel_revenue AS
SELECT channel, CAST(sum(net_amount_eur) AS DECIMAL(28, 2)) AS revenue_eur
FROM orders_clean
GROUP BY ALL;
