-- The staged lines with a currency and a valid price.
FROM staged_lines WHERE currency IS NOT NULL AND unit_price > 0 AND unit_price <> 999999
