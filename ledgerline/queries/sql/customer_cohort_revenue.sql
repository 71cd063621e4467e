WITH dated AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM {booked_days}
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur
FROM dated JOIN sizes USING (cohort_month)
GROUP BY ALL
