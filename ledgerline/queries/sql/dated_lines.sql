-- The staged lines with the day whose rate applies to them.
SELECT *, fx_reference_date AS rate_day FROM staged_lines
