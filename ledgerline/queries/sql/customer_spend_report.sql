SELECT customer_id, customer_email, sum(net_amount_eur)::DECIMAL(28, 2) AS total_spend_eur
FROM booked_lines
GROUP BY ALL
