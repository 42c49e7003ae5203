-- Rows and filled values per ingested file.
SELECT source_name, ingestion_timestamp, ingestion_date, source_file, data_source,
       count(*) AS row_count, CAST(sum(filled_values) AS BIGINT) AS filled_values
FROM {{ ingested_records }}
GROUP BY ALL
