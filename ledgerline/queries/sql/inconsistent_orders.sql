SELECT order_id,
    count(*) AS lines,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT currency) AS currencies,
    count(DISTINCT country) AS countries,
    count(DISTINCT fx_reference_date) AS fx_dates
FROM staged_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING greatest(customers, currencies, countries, fx_dates) > 1
