-- The staged lines, each with its number of null cells. Only these five columns may be null.
SELECT *, 5 - list_count([order_id, channel, product_name, currency, country]) AS nulls
FROM staged_lines
