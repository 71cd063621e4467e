SELECT * EXCLUDE (published_on) FROM {rated_lines} WHERE fx_rate_to_eur IS NOT NULL
