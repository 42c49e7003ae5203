-- One row per archived record and column of its header, with the field's value or null.
WITH raw AS (
    SELECT r.*, h.column_name,
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)[field_no] AS field
    FROM {{ known_records }} AS r
    JOIN {{ header_columns }} AS h USING (header_text)
), unquoted AS (
    SELECT * REPLACE (
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END AS field
    )
    FROM raw
)
SELECT * REPLACE (
    CASE WHEN field NOT IN (
        '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN field END AS field
)
FROM unquoted
