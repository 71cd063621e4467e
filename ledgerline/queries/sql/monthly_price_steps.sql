WITH sorted AS (
    SELECT sku, currency, date_trunc('month', timezone('UTC', order_ts))::DATE AS order_month,
        count(*) AS n, list_sort(list(unit_price::DECIMAL(20, 6))) AS prices
    FROM {priced_lines}
    GROUP BY ALL
), medians AS (
    SELECT sku, currency, order_month, n AS lines,
        round((prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5, 6)::DECIMAL(18, 6) AS median_price
    FROM sorted
    WHERE n >= 3
)
SELECT *,
    lag(order_month) OVER by_month AS previous_month,
    lag(median_price) OVER by_month AS previous_price
FROM medians
WINDOW by_month AS (PARTITION BY sku, currency ORDER BY order_month)
QUALIFY abs(median_price - previous_price) >= 0.1 * previous_price
