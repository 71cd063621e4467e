-- Every staged line with its rate and EUR amounts, or nulls.
WITH lines AS {dated_lines}, rates AS (FROM {windowed_rates} WHERE rate_date <= '2025-06-30')
FROM {valued_lines}
