-- What each text in the feed's numeric columns and order times means as a number.
WITH texts AS (
    SELECT DISTINCT unnest([customer_id, qty, unit_price, order_ts]) AS text FROM order_feed
), numbers AS (
    SELECT text, try_cast(nullif(regexp_extract(
        trim(text, {white_space}), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
    ), '') AS DECIMAL(38, 12)) AS number
    FROM texts
)
SELECT text, number,
    number <> floor(number) AS fractional,
    CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS whole,
    try_cast(round(number, 6) AS DECIMAL(18, 6)) AS price
FROM numbers
WHERE number IS NOT NULL
