-- What an incremental ingest does with each waiting file.
WITH files AS (
    SELECT source_name, source_file, received_at, count(*) FILTER (record_text <> '') AS records
    FROM {{ known_records }}
    GROUP BY ALL
), stored AS (
    SELECT DISTINCT source_name, source_file, true AS in_bronze FROM {{ bronze_lineage }}
), decided AS (
    SELECT files.*, CASE
        WHEN in_bronze THEN 'in_bronze'
        WHEN received_at > min(received_at) OVER (PARTITION BY source_name, source_file)
            THEN 'repeat'
        ELSE 'loaded'
    END AS action
    FROM files
    LEFT JOIN stored USING (source_name, source_file)
)
SELECT source_name, source_file, received_at, action,
       CASE action WHEN 'loaded' THEN records ELSE 0 END AS rows_loaded
FROM decided
