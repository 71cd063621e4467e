-- The characters with the Unicode White_Space property.
SELECT string_agg(chr(code::INT), '')
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\t-\r\x85\pZ]')
