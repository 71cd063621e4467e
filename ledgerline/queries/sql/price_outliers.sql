WITH priced AS {priced_lines}, sorted AS (
    SELECT sku, currency, list_sort(list(unit_price::DECIMAL(20, 6))) AS prices, count(*) AS n
    FROM priced
    GROUP BY ALL
), medians AS (
    SELECT sku, currency, n, round((prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5, 6) AS middle
    FROM sorted
)
SELECT order_id, order_ts, sku, currency, unit_price, middle::DECIMAL(18, 6) AS median_price,
    n AS group_lines, if(unit_price > middle, 'high', 'low') AS side
FROM priced JOIN medians USING (sku, currency)
WHERE unit_price > 5 * middle OR 5 * unit_price::DECIMAL(20, 6) < middle
