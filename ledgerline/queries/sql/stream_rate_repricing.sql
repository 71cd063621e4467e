WITH rates AS (SELECT *, 'RON' AS base_currency FROM rate_feed)
FROM {ron_revenue_by_day}
