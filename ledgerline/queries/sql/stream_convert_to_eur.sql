WITH lines AS {dated_lines}, rates AS {known_rates}
SELECT * EXCLUDE (published_on) FROM {valued_lines} WHERE fx_rate_to_eur IS NOT NULL
