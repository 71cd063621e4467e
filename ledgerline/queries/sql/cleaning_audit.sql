SELECT (SELECT count(*) FROM order_feed) AS raw_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicates,
    count(*) FILTER (new_sku <> sku) AS skus_fixed,
    count(*) FILTER (id_missing) AS ids_missing,
    count(*) FILTER (category IS NULL) AS categories_missing,
    count(*) FILTER (reason = 'test') AS test_rows,
    count(*) FILTER (reason = 'null_status') AS null_status,
    count(*) FILTER (reason = 'invalid_qty') AS invalid_qty,
    count(*) FILTER (needs_price) AS invalid_prices,
    count(*) FILTER (needs_price AND new_price <> 999999) AS prices_repaired,
    count(*) FILTER (reason = 'unresolved_price') AS prices_unresolved,
    count(*) FILTER (reason = 'invalid_date') AS invalid_dates,
    count(*) FILTER (reason = 'incomplete') AS incomplete,
    count(*) FILTER (reason IS NULL) AS clean_rows
FROM {judged_lines}
