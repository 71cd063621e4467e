SELECT new_sku AS sku,
    CASE WHEN count(DISTINCT line.category) = 1 THEN min(line.category) END AS category,
    ['unknown', 'stable', 'conflict'][least(count(DISTINCT line.category), 2) + 1] AS verdict,
    count(DISTINCT line.category) AS categories,
    sum(copies)::BIGINT AS lines,
    coalesce(sum(copies) FILTER (line.category IS NULL), 0)::BIGINT AS missing_lines
FROM {distinct_lines} AS line
WHERE new_sku IS NOT NULL
GROUP BY new_sku
