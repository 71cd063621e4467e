SELECT order_day, country, category,
    count(*) AS lines,
    sum(line_total_eur)::DECIMAL(28, 2) AS gross_eur,
    sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur
FROM {booked_days}
GROUP BY ALL
