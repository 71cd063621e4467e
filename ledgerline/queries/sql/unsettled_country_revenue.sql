SELECT country,
    sum(net_amount_eur)::DECIMAL(28, 2) AS revenue_eur,
    sum(if(status IN ('pending', 'cancelled'), net_amount_eur, 0))::DECIMAL(28, 2) AS unsettled_eur,
    revenue_eur - unsettled_eur > 40000 AS qualifies_without
FROM booked_lines
WHERE category IN ('Books', 'Electronics')
GROUP BY country
HAVING revenue_eur > 40000
