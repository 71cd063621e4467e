SELECT grouping(order_month, country, category)::INT AS summed_over, order_month, country, category,
    count(*) AS lines,
    count(DISTINCT customer_id) AS customers,
    sum(line_total_eur)::DECIMAL(28, 2) AS gross_eur,
    sum(if(status = 'refunded', line_total_eur, 0))::DECIMAL(28, 2) AS refunded_eur,
    sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur
FROM {booked_days}
GROUP BY CUBE (order_month, country, category)
HAVING lines > 0
