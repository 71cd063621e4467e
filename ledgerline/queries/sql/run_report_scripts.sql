SELECT 'customer_spend_eur' AS report, customer_id, customer_email, NULL::VARCHAR AS country,
    NULL::VARCHAR AS channel, NULL::INT AS revenue_rank, total_spend_eur AS amount_eur
FROM {customer_spend_report}
UNION ALL
SELECT 'country_category_revenue', NULL, NULL, country, NULL, revenue_rank, revenue_eur
FROM {country_category_revenue_report}
UNION ALL
SELECT 'channel_revenue', NULL, NULL, NULL, channel, NULL, sum(net_amount_eur)::DECIMAL(28, 2)
FROM booked_lines
GROUP BY channel
