-- The staged RON lines of each FX date, valued at the table `rates`.
WITH lines AS (FROM {dated_lines} WHERE currency = 'RON')
SELECT fx_reference_date, count(*) AS lines, fx_rate_to_eur, published_on,
    sum(net_amount_eur)::DECIMAL(28, 2) AS net_eur
FROM {valued_lines}
GROUP BY ALL
