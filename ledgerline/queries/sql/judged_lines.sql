-- The deduplicated lines as text, their `new_` values after parsing and repair, and the verdict.
WITH numbers AS {number_readings}, times AS {parse_order_times}, typed AS (
    SELECT line.*,
        id.whole IS NULL AS id_missing,
        coalesce(
            id.whole, try_cast(regexp_extract(customer_email, 'customer([0-9]+)@', 1) AS BIGINT)
        ) AS new_customer_id,
        ordered.parsed AS new_order_ts,
        timezone('UTC', fx.parsed)::DATE AS new_fx_date,
        units.whole AS new_qty,
        CASE WHEN cost.price > 0 AND cost.price <> 999999 THEN cost.price END AS own_price,
        CASE
            WHEN status = 'test' THEN 'test'
            WHEN status IS NULL THEN 'null_status'
            WHEN coalesce(units.whole, 0) <= 0 THEN 'invalid_qty'
        END AS screened_out
    FROM {distinct_lines} AS line
    LEFT JOIN numbers AS id ON id.text = customer_id
    LEFT JOIN numbers AS units ON units.text = qty
    LEFT JOIN numbers AS cost ON cost.text = unit_price
    LEFT JOIN times AS ordered ON ordered.field = 'order_ts' AND ordered.raw_text = order_ts
    LEFT JOIN times AS fx ON fx.field = 'fx_reference_date' AND fx.raw_text = fx_reference_date
), votes AS (
    SELECT new_sku, currency, list_sort(list(own_price::DECIMAL(20, 6))) AS prices, count(*) AS n
    FROM typed
    WHERE screened_out IS NULL AND own_price IS NOT NULL
    GROUP BY ALL
), medians AS (
    SELECT new_sku, currency,
        round((prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5, 6)::DECIMAL(18, 6) AS median_price
    FROM votes
), repaired AS (
    SELECT typed.*, median_price,
        known.category AS sku_category,
        coalesce(typed.category, known.category) AS new_category,
        coalesce(own_price, median_price) AS new_price,
        screened_out IS NULL AND own_price IS NULL AS needs_price
    FROM typed
    LEFT JOIN medians USING (new_sku, currency)
    LEFT JOIN {sku_category_map} AS known ON known.sku = typed.new_sku
)
SELECT *, coalesce(screened_out, CASE
    WHEN new_price IS NULL OR new_price = 999999 THEN 'unresolved_price'
    WHEN new_order_ts IS NULL OR new_fx_date IS NULL THEN 'invalid_date'
    WHEN new_customer_id IS NULL OR new_category IS NULL OR sku IS NULL OR customer_email IS NULL
        THEN 'incomplete'
END) AS reason
FROM repaired
