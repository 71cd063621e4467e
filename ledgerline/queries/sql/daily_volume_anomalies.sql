WITH counts AS (
    SELECT channel, order_day, count(*) AS n FROM {booked_days} GROUP BY ALL
), calendar AS (
    SELECT channel, 0 AS n, unnest(generate_series(
        min(order_day), (SELECT max(order_day) FROM counts), INTERVAL 1 DAY
    ))::DATE AS order_day
    FROM counts
    GROUP BY channel
), levels AS (
    SELECT channel, order_day, sum(n)::BIGINT AS lines,
        (sum(sum(n)) OVER (
            PARTITION BY channel ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ))::BIGINT AS previous_lines
    FROM (FROM counts UNION ALL BY NAME FROM calendar)
    GROUP BY channel, order_day
)
SELECT *, if(28 * lines > 3 * previous_lines, 'spike', 'drop') AS anomaly
FROM levels
WHERE previous_lines >= 28 AND (28 * lines > 3 * previous_lines OR 84 * lines < previous_lines)
