WITH fetched AS {payload_lines}, old_run AS (
    WITH order_feed AS (FROM fetched WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
    FROM {judged_lines}
), new_run AS (
    WITH order_feed AS (FROM fetched)
    SELECT DISTINCT new_sku, currency, sku_category, median_price FROM {judged_lines}
), both_runs AS (
    SELECT a.*, b.sku_category AS later_category, b.median_price AS later_price
    FROM old_run AS a
    JOIN new_run AS b ON a.new_sku = b.new_sku AND a.currency IS NOT DISTINCT FROM b.currency
), fills AS (
    SELECT 'category' AS field, new_sku AS sku, currency,
        sku_category AS old_value, later_category AS new_value
    FROM both_runs WHERE category IS NULL
    UNION ALL
    SELECT 'unit_price', new_sku, currency, median_price::VARCHAR, later_price::VARCHAR
    FROM both_runs WHERE needs_price
)
SELECT *, count(*) AS lines FROM fills WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL
