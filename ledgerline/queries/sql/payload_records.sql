-- Each JSON object of an accepted payload.
SELECT payload_id, generate_subscripts(records, 1)::INT AS line_no, fetched_at,
    unnest(records) AS record
FROM (
    SELECT payload_id, fetched_at,
        json_extract(CASE WHEN verdict = 'ok' THEN body END, '$[*]') AS records
    FROM order_payloads JOIN {payload_gate} USING (payload_id)
)
