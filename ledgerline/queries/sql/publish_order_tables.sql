SELECT 'orders_raw' AS table_name, count(*) AS row_count, 14 AS column_count,
    coalesce(sum(14 - list_count([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM order_feed
UNION ALL
SELECT 'orders_clean', count(*), 18, coalesce(sum(18 - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM booked_lines)
UNION ALL
SELECT 'fx_rates', count(*), 5, 0 FROM {rates_used}
