SELECT
    path,
    arrived_at,
    first_value(path) OVER copies AS original_path,
    octet_length(content) AS size_bytes
FROM landing_files
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY string_split(path, '/')[-1], content ORDER BY arrived_at, path)
QUALIFY path <> original_path
