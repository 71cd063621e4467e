SELECT 'customer_spend_eur' AS report, spend_rank AS export_row, customer_id, customer_email,
    NULL::VARCHAR AS country, total_spend_eur AS amount_eur
FROM {customer_spend_concentration}
UNION ALL
SELECT 'country_category_revenue', revenue_rank, NULL, NULL, country, revenue_eur
FROM {country_category_revenue_report}
