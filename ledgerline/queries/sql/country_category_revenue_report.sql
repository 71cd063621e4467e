SELECT (row_number() OVER (ORDER BY sum(net_amount_eur) DESC, country NULLS FIRST))::INT
        AS revenue_rank,
    country,
    sum(net_amount_eur)::DECIMAL(28, 2) AS revenue_eur
FROM booked_lines
WHERE category IN ('Books', 'Electronics')
GROUP BY country
HAVING revenue_eur > 40000
