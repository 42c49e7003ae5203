-- Files, Bronze rows and Silver rows per source and load day.
WITH bronze AS (
    SELECT source_name, ingestion_date,
           count(DISTINCT (ingestion_timestamp, source_file)) AS files, count(*) AS bronze_rows
    FROM {{ bronze_lineage }}
    GROUP BY ALL
), kept_orders AS (
    SELECT ingestion_date, count(*) AS kept FROM {{ silver_orders }} GROUP BY ALL
)
SELECT bronze.*,
       CASE source_name WHEN 'orders' THEN coalesce(kept, 0) ELSE bronze_rows END AS silver_rows,
       bronze_rows - silver_rows AS dropped_rows
FROM bronze
LEFT JOIN kept_orders USING (ingestion_date)
