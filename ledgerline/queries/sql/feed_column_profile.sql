WITH cells AS (
    FROM order_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, trim(value, {white_space}) AS stripped
    FROM (
        SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
        UNION ALL
        SELECT column_name, NULL, 0 FROM (DESCRIBE order_feed)
    )
)
SELECT column_name,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
    sum(if(stripped = '', n, 0))::BIGINT AS blank_rows,
    sum(if(stripped NOT IN ('', value), n, 0))::BIGINT AS padded_rows,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_rows
FROM counted
GROUP BY column_name
