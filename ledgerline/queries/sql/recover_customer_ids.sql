WITH pairs AS (
    SELECT customer_id AS raw_customer_id, customer_email, count(*) AS lines,
        try_cast(regexp_extract(customer_email, 'customer([0-9]+)@', 1) AS BIGINT) AS embedded
    FROM order_feed
    GROUP BY ALL
)
SELECT raw_customer_id, customer_email,
    coalesce(whole, embedded) AS customer_id,
    CASE WHEN whole IS NOT NULL THEN 'given' WHEN embedded IS NOT NULL THEN 'email' ELSE 'none' END
        AS id_source,
    coalesce(fractional, false) AS fractional,
    lines
FROM pairs LEFT JOIN {number_readings} ON text = raw_customer_id
