SELECT * EXCLUDE (fx_rate_to_eur, published_on, line_total_eur, net_amount_eur),
    if(currency = 'RON', 'missing_rate', 'unsupported_currency') AS reason
FROM {rated_lines}
WHERE fx_rate_to_eur IS NULL
