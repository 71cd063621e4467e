WITH records AS (
    SELECT file_id, fetched_at, generate_subscripts(texts, 1) AS place, unnest(texts) AS text
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS texts FROM rate_files)
    WHERE http_status < 400
), split AS (
    SELECT *,
        [trim(c, '"') FOR c IN regexp_extract_all(',' || text, ',("[^"]*"|[^,]*)', 1)] AS cells
    FROM records
), named AS (
    SELECT line.file_id, line.fetched_at, line.place,
        line.cells[list_position(header.cells, 'date')] AS day,
        line.cells[list_position(header.cells, 'rate')] AS rate
    FROM split AS line JOIN split AS header USING (file_id)
    WHERE header.place = 1 AND line.place > 1 AND list_has_all(header.cells, ['date', 'rate'])
)
SELECT try_cast(day AS DATE) AS rate_date, try_cast(rate AS DECIMAL(18, 8)) AS rate, file_id,
    count(*) OVER (PARTITION BY day) AS versions
FROM named
WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, file_id DESC, place DESC) = 1
