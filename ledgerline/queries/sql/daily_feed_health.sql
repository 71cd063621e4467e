WITH judged AS (
    SELECT fetched_at, verdict, elements,
        row_number() OVER (PARTITION BY verdict, body ORDER BY fetched_at, payload_id) AS copy_no,
        lag(fetched_at) OVER (PARTITION BY verdict ORDER BY fetched_at, payload_id) AS previous
    FROM order_payloads JOIN {payload_gate} USING (payload_id)
)
SELECT timezone('UTC', fetched_at)::DATE AS fetch_day,
    count(*) AS payloads,
    count(*) FILTER (verdict = 'http_error') AS http_errors,
    count(*) FILTER (verdict NOT IN ('ok', 'http_error')) AS bad_bodies,
    coalesce(sum(elements) FILTER (verdict = 'ok'), 0)::BIGINT AS lines,
    count(*) FILTER (verdict = 'ok' AND copy_no > 1) AS repeated_bodies,
    max((epoch_us(fetched_at) - epoch_us(previous)) // 1000000) FILTER (verdict = 'ok')
        AS longest_gap_seconds
FROM judged
GROUP BY ALL
