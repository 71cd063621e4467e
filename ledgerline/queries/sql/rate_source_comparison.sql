WITH by_feed AS (
    WITH rates AS {known_rates} FROM {ron_revenue_by_day}
), by_table AS (
    WITH rates AS (FROM currency_rates WHERE rate_date <= '2025-06-30') FROM {ron_revenue_by_day}
), by_files AS (
    WITH rate_feed AS (SELECT file_id AS seq, rate_date, rate FROM {ingest_rate_files}),
        rates AS {known_rates}
    FROM {ron_revenue_by_day}
), days AS (
    SELECT fx_reference_date, a.lines, a.net_eur AS x, b.net_eur AS y, c.net_eur AS z,
        x + y + z IS NOT NULL AS rated
    FROM by_feed AS a
    JOIN by_table AS b USING (fx_reference_date)
    JOIN by_files AS c USING (fx_reference_date)
)
SELECT date_trunc('month', fx_reference_date)::DATE AS fx_month,
    sum(days.lines)::BIGINT AS lines,
    sum(if(rated, 0, days.lines))::BIGINT AS unrated_lines,
    sum(if(rated, x, 0))::DECIMAL(28, 2) AS rate_feed_eur,
    sum(if(rated, y, 0))::DECIMAL(28, 2) AS currency_rates_eur,
    sum(if(rated, z, 0))::DECIMAL(28, 2) AS rate_files_eur,
    (greatest(rate_feed_eur, currency_rates_eur, rate_files_eur)
        - least(rate_feed_eur, currency_rates_eur, rate_files_eur))::DECIMAL(28, 2) AS spread_eur
FROM days
GROUP BY fx_month
