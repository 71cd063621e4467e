WITH cells AS (
    FROM {payload_lines} UNPIVOT INCLUDE NULLS (
        value FOR field IN (COLUMNS(* EXCLUDE (payload_id, line_no, fetched_at)))
    )
), counts AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_day, field,
        count(*) AS lines,
        count(*) FILTER (coalesce(trim(value, {white_space}), '') = '') AS missing_lines
    FROM cells
    GROUP BY ALL
)
SELECT *, 20 * missing_lines > lines AS alert FROM counts
