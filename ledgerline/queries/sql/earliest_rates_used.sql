SELECT fx_reference_date, rate_to_eur FROM {rates_used} ORDER BY ALL LIMIT 20
