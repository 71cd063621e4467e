WITH shapes AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS value FROM order_payloads
), verdicts AS (
    SELECT payload_id, value, CASE
        WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
        WHEN coalesce(trim(body, {white_space}), '') = '' THEN 'empty_body'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN json_type(value) <> 'ARRAY' THEN 'not_array'
        WHEN len([t FOR t IN json_type(value, '$[*]') IF t <> 'OBJECT']) > 0 THEN 'not_records'
        ELSE 'ok'
    END AS verdict
    FROM shapes
)
SELECT payload_id, verdict,
    CASE WHEN verdict IN ('ok', 'not_records') THEN json_array_length(value) END::INT AS elements
FROM verdicts
