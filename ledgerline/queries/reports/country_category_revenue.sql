-- The countries that sell over 40,000 EUR of Books and Electronics together, best first.
DROP TABLE IF EXISTS country_category_revenue;

CREATE TABLE country_category_revenue AS
FROM orders_clean
|> WHERE category IN ('Books', 'Electronics')
|> AGGREGATE CAST(sum(net_amount_eur) AS DECIMAL(28, 2)) AS revenue_eur GROUP BY country
|> WHERE revenue_eur > 40000
|> SELECT row_number() OVER (ORDER BY revenue_eur DESC, country NULLS FIRST) AS revenue_rank, *;
