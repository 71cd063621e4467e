WITH rates AS {known_rates}, at_fx_date AS (
    WITH lines AS (FROM {dated_lines} WHERE currency = 'RON') FROM {valued_lines}
), at_both AS (
    WITH lines AS (
        SELECT order_ts, currency, status, line_total_original, net_amount_eur AS booked,
            timezone('UTC', order_ts)::DATE AS rate_day
        FROM at_fx_date
    )
    SELECT *, booked + net_amount_eur IS NOT NULL AS rated FROM {valued_lines}
)
SELECT date_trunc('month', timezone('UTC', order_ts))::DATE AS order_month,
    count(*) AS lines,
    count(*) FILTER (NOT rated) AS unrated_lines,
    sum(if(rated, booked, 0))::DECIMAL(28, 2) AS reference_net_eur,
    sum(if(rated, net_amount_eur, 0))::DECIMAL(28, 2) AS order_day_net_eur,
    sum(if(rated, booked - net_amount_eur, 0))::DECIMAL(28, 2) AS effect_eur
FROM at_both
GROUP BY ALL
