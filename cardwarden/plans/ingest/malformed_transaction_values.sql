WITH lines AS (
    SELECT regexp_replace(unnest(string_split(decode(content), chr(10))[2:]), '\r$', '') AS line
    FROM landing_files
    WHERE ends_with(path, '.txt')
), split AS (
    SELECT
        *,
        [
            nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ] AS fields
    FROM lines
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
    WHERE len(fields) <= 7
), malformed AS (
    SELECT 'trans_date' AS column_name, fields[2] AS raw_value FROM parsed WHERE trans_date IS NULL
    UNION ALL
    SELECT 'amt', fields[3] FROM parsed WHERE amt IS NULL
)
SELECT column_name, raw_value, count(*) AS row_count
FROM malformed
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
