SELECT *, refunded_lines / lines AS refund_rate,
    sum(refunded_lines) OVER (PARTITION BY category) / sum(lines) OVER (PARTITION BY category)
        AS category_refund_rate
FROM (
    SELECT category, sku,
        count(*) AS lines,
        count(*) FILTER (status = 'refunded') AS refunded_lines,
        sum(if(status = 'refunded', line_total_eur, 0))::DECIMAL(28, 2) AS refunded_eur
    FROM booked_lines
    GROUP BY ALL
)
