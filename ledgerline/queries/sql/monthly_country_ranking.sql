WITH ranked AS (
    SELECT order_month, country, sum(net_amount_eur)::DECIMAL(28, 2) AS revenue_eur,
        (row_number() OVER (
            PARTITION BY order_month ORDER BY revenue_eur DESC, country NULLS FIRST
        ))::INT AS revenue_rank
    FROM {booked_days}
    WHERE category IN ('Books', 'Electronics')
    GROUP BY order_month, country
)
SELECT this.*, earlier.revenue_rank AS previous_rank, earlier.revenue_eur AS previous_revenue_eur
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.country IS NOT DISTINCT FROM this.country
    AND earlier.order_month = this.order_month - INTERVAL 1 MONTH
