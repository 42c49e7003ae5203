-- The ingested reviews, numbered within their files.
SELECT * EXCLUDE (row_id),
       row_number() OVER (PARTITION BY ingestion_timestamp, source_file ORDER BY row_id)
           AS source_row
FROM {{ ingested_reviews }}
