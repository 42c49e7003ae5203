-- The narrowest type for each column of each waiting file.
WITH stripped AS (
    SELECT *, regexp_replace(field, {{ padding_pattern }}, '', 'g') AS value
    FROM {{ record_fields }}
)
SELECT source_name, source_file, received_at, column_name,
       count(value) AS filled_values,
       count(*) FILTER (regexp_matches(value, {{ number_pattern }})) AS number_values,
       count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) AS integer_values,
       CASE WHEN filled_values = 0 THEN 'empty'
            WHEN integer_values = filled_values THEN 'bigint'
            WHEN number_values = filled_values THEN 'double'
            ELSE 'string' END AS inferred_type
FROM stripped
GROUP BY source_name, source_file, received_at, column_name
