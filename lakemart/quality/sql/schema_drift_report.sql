-- Per source and column, the waiting files that have it and that lack it.
WITH file_columns AS (
    SELECT DISTINCT source_name, source_file, received_at, column_name
    FROM {{ known_records }}
    JOIN {{ header_columns }} USING (header_text)
), files AS (
    SELECT source_name, count(DISTINCT (source_file, received_at)) AS files
    FROM file_columns
    GROUP BY source_name
), sightings AS (
    SELECT source_name, column_name, received_at FROM file_columns
    UNION ALL
    SELECT source_name, column_name, NULL FROM {{ source_columns }}
)
SELECT source_name, column_name, bool_or(received_at IS NULL) AS known,
       count(received_at) AS files_with, files - count(received_at) AS files_without,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM sightings
JOIN files USING (source_name)
GROUP BY source_name, column_name, files
