WITH skus AS (
    SELECT sku, count(*) AS lines,
        upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')) AS core,
        regexp_full_match(sku, 'SKU-[A-Z]{2}-[0-9]{3}') AS well_formed
    FROM staged_lines
    GROUP BY sku
)
SELECT bad.sku, bad.lines,
    count(good.sku) AS candidates,
    first(good.sku ORDER BY levenshtein(bad.core, good.core), good.lines DESC, good.sku)
        AS suggested_sku,
    min(levenshtein(bad.core, good.core))::INT AS distance
FROM (FROM skus WHERE NOT well_formed) AS bad
LEFT JOIN (FROM skus WHERE well_formed) AS good ON levenshtein(bad.core, good.core) <= 1
GROUP BY bad.sku, bad.lines
