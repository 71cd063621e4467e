WITH order_feed AS {ingest_order_payloads},
    rate_feed AS (SELECT file_id AS seq, rate_date, rate FROM {ingest_rate_files}),
    staged_lines AS {clean_order_lines},
    booked_lines AS {convert_lines_to_eur}
FROM {refresh_reports}
