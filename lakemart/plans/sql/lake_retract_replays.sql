-- Every table's size, and every mart's control total, with and without the replayed loads.
WITH replays AS MATERIALIZED (FROM {{ replayed_loads }}),
     kept_orders AS (
         FROM bronze_orders ANTI JOIN (FROM replays WHERE source_name = 'orders')
         USING (ingestion_timestamp, source_file)
     ),
     kept_customers AS (
         FROM bronze_customers ANTI JOIN (FROM replays WHERE source_name = 'customers')
         USING (ingestion_timestamp, source_file)
     ),
     kept_items AS (
         FROM bronze_items ANTI JOIN (FROM replays WHERE source_name = 'items')
         USING (ingestion_timestamp, source_file)
     ),
     kept_payments AS (
         FROM bronze_payments ANTI JOIN (FROM replays WHERE source_name = 'payments')
         USING (ingestion_timestamp, source_file)
     ),
     kept_reviews AS (
         FROM bronze_reviews ANTI JOIN (FROM replays WHERE source_name = 'reviews')
         USING (ingestion_timestamp, source_file)
     ),
     sources AS (SELECT DISTINCT source_name FROM {{ source_columns }}),
     bronze AS (
         SELECT source_name,
                count(loaded.source_name) AS rows_before,
                count(loaded.source_name) - count(replays.source_name) AS rows_after
         FROM sources
         LEFT JOIN {{ bronze_lineage }} AS loaded USING (source_name)
         LEFT JOIN replays USING (source_name, ingestion_timestamp, source_file)
         GROUP BY source_name
     ),
     restated AS (
         WITH bronze_orders AS (FROM kept_orders),
              bronze_customers AS (FROM kept_customers),
              bronze_items AS (FROM kept_items),
              bronze_payments AS (FROM kept_payments),
              bronze_reviews AS (FROM kept_reviews)
         FROM {{ gold_publish }}
     )
SELECT 'gold' AS layer, mart AS table_name,
       published.row_count AS rows_before, restated.row_count AS rows_after,
       published.total AS total_before, restated.total AS total_after
FROM {{ gold_publish }} AS published
JOIN restated USING (mart)
UNION ALL
SELECT 'bronze', *, NULL, NULL FROM bronze
UNION ALL
SELECT 'silver', *, NULL, NULL FROM bronze WHERE source_name <> 'orders'
UNION ALL
SELECT 'silver', 'orders',
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM bronze_orders)),
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM kept_orders)),
       NULL, NULL
