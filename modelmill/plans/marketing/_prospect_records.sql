-- The distinct data lines, those that are records of 16 fields, and the well-formed ones, typed.
data_lines AS (SELECT DISTINCT * FROM prospect_lines WHERE line_no > 0),
records AS (
    SELECT file_id, line_no, received_at,
        [
            nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM data_lines
    WHERE regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),){16}')
),
prospects AS (
    SELECT file_id, line_no, received_at, f[1]::BIGINT AS prospect_id, f[2]::BIGINT AS age,
        f[3] AS job, f[4] AS marital, f[5] AS education, f[6] AS in_default, f[7] AS housing,
        f[8] AS loan, f[9] AS contact, f[10] AS contact_month, f[11] AS day_of_week,
        f[12]::BIGINT AS duration, f[13]::BIGINT AS campaign, f[14]::BIGINT AS pdays,
        f[15]::BIGINT AS previous, f[16] AS poutcome
    FROM records
    WHERE f[1] IS NOT NULL
        AND list_bool_and([regexp_full_match(v, '-?[0-9]{1,18}') FOR v IN f[1:2] || f[12:15]])
)
