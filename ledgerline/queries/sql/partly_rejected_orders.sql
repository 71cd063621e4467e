SELECT order_id,
    sum(copies)::BIGINT AS raw_lines,
    count(*) AS distinct_lines,
    count(*) FILTER (status = 'test') AS test_lines,
    count(*) FILTER (reason IS NULL) AS clean_lines,
    if(clean_lines = 0, 'lost', 'partial') AS outcome
FROM {judged_lines}
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING distinct_lines > test_lines + clean_lines
