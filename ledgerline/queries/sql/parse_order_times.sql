WITH texts AS (
    SELECT field, raw_text, trim(raw_text, {white_space}) AS stripped, count(*) AS lines
    FROM (UNPIVOT order_feed ON order_ts, fx_reference_date INTO NAME field VALUE raw_text)
    GROUP BY field, raw_text
), parts AS (
    SELECT *, unnest(regexp_extract(
        stripped,
        '^(\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})'
            || '(?:[T ]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['written', 'hh', 'mi', 'ss', 'fraction', 'zone_sign', 'zone_hh', 'zone_mi']
    ))
    FROM texts
), pieces AS (
    SELECT field, raw_text, lines, number,
        epoch_us(CASE WHEN regexp_matches(written, '^\d{4}')
            THEN try_strptime(written, ['%Y-%m-%d', '%Y/%m/%d'])
            ELSE try_strptime(
                written, ['%m/%d/%Y', '%m-%d-%Y', '%m.%d.%Y', '%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y']
            )
        END) AS midnight,
        ('0' || hh)::BIGINT * 3600 + ('0' || mi)::INT * 60 + ('0' || ss)::INT
            - (zone_sign || '1')::INT * (('0' || zone_hh)::INT * 3600 + ('0' || zone_mi)::INT * 60)
            AS seconds,
        rpad(fraction, 6, '0')::INT AS micros
    FROM parts LEFT JOIN {number_readings} ON text = raw_text
), instants AS (
    SELECT field, raw_text, lines, make_timestamp(CASE
        WHEN field = 'fx_reference_date' THEN midnight
        WHEN abs(number) < 100000000000 THEN floor(number * 1000000)::BIGINT
        WHEN abs(number) < 100000000000000 THEN floor(number * 1000)::BIGINT
        ELSE midnight + seconds * 1000000 + micros
    END) AS instant
    FROM pieces
)
SELECT field, raw_text,
    CASE WHEN instant::DATE BETWEEN '1677-09-22' AND '2262-04-10' THEN timezone('UTC', instant) END
        AS parsed,
    lines
FROM instants
