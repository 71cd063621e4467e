SELECT *,
    row_number() OVER by_spend AS spend_rank,
    (sum(total_spend_eur) OVER by_spend)::DECIMAL(28, 2) AS cumulative_eur,
    cumulative_eur::DOUBLE / nullif(sum(total_spend_eur) OVER (), 0)::DOUBLE AS cumulative_share
FROM {customer_spend_report}
WINDOW by_spend AS (ORDER BY total_spend_eur DESC, customer_id, customer_email)
