WITH staged_lines AS {clean_order_lines}, booked_lines AS {convert_lines_to_eur}, totals AS (
    SELECT 'orders_raw' AS table_name, count(*) AS row_count, NULL AS amount FROM order_feed
    UNION ALL
    SELECT 'orders_clean', count(*), coalesce(sum(net_amount_eur), 0) FROM booked_lines
    UNION ALL
    SELECT 'fx_rates', count(*), NULL FROM {rates_used}
    UNION ALL
    SELECT 'customer_spend_eur', count(*), coalesce(sum(total_spend_eur), 0)
    FROM {customer_spend_report}
    UNION ALL
    SELECT 'country_category_revenue', count(*), coalesce(sum(revenue_eur), 0)
    FROM {country_category_revenue_report}
)
SELECT table_name, row_count, amount::DECIMAL(28, 2) AS amount_eur FROM totals
