WITH RECURSIVE passes AS (
    SELECT sku, currency, count(*) AS lines, list(unit_price) AS kept
    FROM {priced_lines}
    GROUP BY ALL
    UNION ALL
    SELECT sku, currency, lines, inside
    FROM (
        SELECT *, [price FOR price IN kept IF abs(price - mean) <= 3 * deviation + 0.0001] AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE len(inside) < len(kept)
)
SELECT sku, currency, len(kept) AS kept_lines, lines - len(kept) AS removed_lines,
    list_min(kept) AS low_price, list_max(kept) AS high_price, list_avg(kept) AS mean_price
FROM passes
QUALIFY len(kept) = min(len(kept)) OVER (PARTITION BY sku, currency)
