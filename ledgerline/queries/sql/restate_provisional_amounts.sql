WITH first_run AS {rated_lines}, second_run AS (
    WITH rates AS (FROM {windowed_rates} WHERE rate_date <= '2025-07-31'), lines AS (
        SELECT order_id, customer_id, sku, fx_reference_date, currency, status, line_total_original,
            fx_reference_date AS rate_day, fx_rate_to_eur AS old_rate, net_amount_eur AS old_net_eur
        FROM first_run
    )
    FROM {valued_lines}
)
SELECT order_id, customer_id, sku, fx_reference_date, old_rate, fx_rate_to_eur AS new_rate,
    old_net_eur, net_amount_eur AS new_net_eur
FROM second_run
WHERE old_rate IS DISTINCT FROM new_rate
