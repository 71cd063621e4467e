WITH at_first AS (
    WITH rates AS (SELECT * REPLACE (-seq AS seq) FROM {known_rates}) FROM {ron_revenue_by_day}
), at_last AS (
    WITH rates AS {known_rates} FROM {ron_revenue_by_day}
)
SELECT fx_reference_date, a.fx_rate_to_eur AS first_rate, b.fx_rate_to_eur AS final_rate, a.lines,
    a.net_eur AS first_net_eur, b.net_eur AS final_net_eur
FROM at_first AS a JOIN at_last AS b USING (fx_reference_date)
WHERE first_rate IS DISTINCT FROM final_rate
