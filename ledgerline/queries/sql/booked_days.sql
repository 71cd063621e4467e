-- The booked lines with the UTC day and month of their order time.
SELECT *, timezone('UTC', order_ts)::DATE AS order_day,
    date_trunc('month', order_day)::DATE AS order_month
FROM booked_lines
