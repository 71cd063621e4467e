SELECT min(fx_reference_date) AS first_date,
    max(fx_reference_date) AS last_date,
    count(*) AS lines,
    count(*) FILTER (currency = 'EUR') AS eur_lines,
    count(*) FILTER (currency = 'RON') AS ron_lines,
    count(*) FILTER (currency IS NULL OR currency NOT IN ('EUR', 'RON')) AS other_lines,
    count(*) FILTER (currency = 'RON' AND fx_rate_to_eur IS NULL) AS missing_rates,
    coalesce(sum(line_total_eur), 0)::DECIMAL(28, 2) AS gross_eur,
    coalesce(sum(net_amount_eur), 0)::DECIMAL(28, 2) AS net_eur
FROM {rated_lines}
