-- Net spend per account and mailbox.
DROP TABLE IF EXISTS customer_spend_eur;

CREATE TABLE customer_spend_eur AS
SELECT customer_id, customer_email, CAST(sum(net_amount_eur) AS DECIMAL(28, 2)) AS total_spend_eur
FROM orders_clean
GROUP BY ALL;
