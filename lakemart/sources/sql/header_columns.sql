-- The column names in each distinct header line, numbered from 1.
WITH split AS (
    SELECT DISTINCT header_text, regexp_extract_all(
        ',' || regexp_replace(header_text, '^\x{feff}', ''), ',("(?:[^"]|"")*"|[^,]*)', 1
    ) AS names
    FROM csv_records
), numbered AS (
    SELECT header_text, unnest(names) AS name, generate_subscripts(names, 1) AS field_no FROM split
)
SELECT header_text, field_no,
       CASE WHEN name LIKE '"%"' THEN replace(name[2:-2], '""', '"') ELSE name END AS column_name
FROM numbered
