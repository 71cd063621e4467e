SELECT (fx_reference_date - published_on)::INT AS rate_age_days,
    fx_reference_date > '2025-06-30' AS provisional,
    count(*) AS lines,
    sum(line_total_original)::DECIMAL(28, 2) AS gross_ron,
    sum(line_total_eur)::DECIMAL(28, 2) AS gross_eur
FROM {rated_lines}
WHERE currency = 'RON'
GROUP BY ALL
