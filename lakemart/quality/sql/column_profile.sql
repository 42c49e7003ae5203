-- Null, blank, padded and distinct values per source column.
WITH cells AS (
    SELECT *, true AS present, regexp_replace(value, {{ padding_pattern }}, '', 'g') AS stripped
    FROM {{ raw_cells }}
)
SELECT source_name, column_name,
       count(present) AS row_count,
       count(present) - count(value) AS null_count,
       count(*) FILTER (stripped = '') AS blank_count,
       count(*) FILTER (stripped <> value) AS padded_count,
       count(DISTINCT stripped) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM {{ source_columns }}
LEFT JOIN cells USING (source_name, column_name)
GROUP BY source_name, column_name
