SELECT spend_rank::INT AS spend_rank, customer_id, customer_email, total_spend_eur
FROM {customer_spend_concentration}
WHERE spend_rank <= 15
