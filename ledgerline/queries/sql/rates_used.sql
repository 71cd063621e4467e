SELECT fx_reference_date, fx_rate_to_eur AS rate_to_eur,
    'RON' AS base_currency, 'EUR' AS quote_currency, 'BNR via Frankfurter' AS provider,
    count(*) AS lines,
    sum(line_total_eur)::DECIMAL(28, 2) AS gross_eur
FROM booked_lines
WHERE currency = 'RON'
GROUP BY ALL
