-- The deduplicated lines, with the SKU after its spelling fix.
SELECT *, CASE sku
    WHEN 'SKU-FA-O03' THEN 'SKU-FA-003'
    WHEN 'SKU HK 003' THEN 'SKU-HK-003'
    WHEN 'SKUEL001' THEN 'SKU-EL-001'
    ELSE sku
END AS new_sku
FROM {dedup_normalized_lines}
