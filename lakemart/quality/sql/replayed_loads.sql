-- The loads whose sorted rows equal those of an earlier load of the same table.
WITH loads AS (
    SELECT source_name, ingestion_timestamp, source_file, count(*) AS row_count,
           list(content ORDER BY content) AS contents
    FROM {{ raw_rows }}
    GROUP BY ALL
)
SELECT * EXCLUDE (contents),
       first_value(ingestion_timestamp) OVER copies AS original_timestamp,
       first_value(source_file) OVER copies AS original_file
FROM loads
WINDOW copies AS (PARTITION BY source_name, contents ORDER BY ingestion_timestamp, source_file)
QUALIFY row_number() OVER copies > 1
