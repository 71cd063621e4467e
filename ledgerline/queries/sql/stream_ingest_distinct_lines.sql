WITH order_feed AS {payload_lines}
SELECT * EXCLUDE (copies) FROM {dedup_normalized_lines}
