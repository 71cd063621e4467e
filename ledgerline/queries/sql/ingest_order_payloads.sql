SELECT * EXCLUDE (fetched_at) FROM {payload_lines}
