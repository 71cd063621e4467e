SELECT customer_id, customer_email,
    (sum(net_amount_eur) FILTER (NOT is_new))::DECIMAL(28, 2) AS previous_spend_eur,
    sum(net_amount_eur)::DECIMAL(28, 2) AS total_spend_eur,
    count(*) FILTER (is_new) AS new_lines
FROM (
    SELECT *, false AS is_new FROM booked_lines
    UNION ALL
    SELECT *, true FROM {convert_lines_to_eur}
)
GROUP BY ALL
