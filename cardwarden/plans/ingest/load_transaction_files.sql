WITH named AS (
    SELECT *, string_split(path, '/')[-1] AS file_name FROM landing_files
), routed AS (
    SELECT
        *,
        CASE
            WHEN ends_with(file_name, '.txt') THEN 'transactions'
            WHEN starts_with(file_name, 'terminals_') THEN 'terminals'
            WHEN starts_with(file_name, 'passport_blacklist_') THEN 'blacklist'
        END AS feed,
        CASE WHEN feed IS NOT NULL
            THEN CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.[^_]*$', 1), '%d%m%Y') AS DATE)
        END AS batch_dt
    FROM named
), texts AS (
    SELECT path, batch_dt, string_split(decode(content), chr(10)) AS parts FROM routed WHERE feed = 'transactions'
), numbered AS (
    SELECT path, batch_dt, generate_subscripts(parts, 1) AS line_no, regexp_replace(unnest(parts), '\r$', '') AS line
    FROM texts
), split AS (
    SELECT
        *,
        [
            nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ] AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(fields[2] AS TIMESTAMP)
        END AS trans_date,
        CASE WHEN regexp_full_match(fields[3], '-?\d{1,8}([.,]\d{1,2})?')
            THEN try_cast(replace(fields[3], ',', '.') AS DECIMAL(10, 2))
        END AS amt
    FROM split
)
SELECT
    fields[1] AS trans_id, trans_date, amt, fields[4] AS card_num, fields[5] AS oper_type, fields[6] AS oper_result,
    fields[7] AS terminal, batch_dt, path
FROM parsed
WHERE len(fields) <= 7
