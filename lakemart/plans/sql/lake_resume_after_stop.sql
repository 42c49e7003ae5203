-- The size of every table once the waiting files have been added to the history.
WITH all_orders AS (FROM bronze_orders UNION ALL BY NAME FROM {{ ingested_orders }}),
     all_customers AS (FROM bronze_customers UNION ALL BY NAME FROM {{ ingested_customers }}),
     all_items AS (FROM bronze_items UNION ALL BY NAME FROM {{ ingested_items }}),
     all_payments AS (FROM bronze_payments UNION ALL BY NAME FROM {{ ingested_payments }}),
     all_reviews AS (FROM bronze_reviews UNION ALL BY NAME FROM {{ ingested_reviews }}),
     sources AS (SELECT DISTINCT source_name FROM {{ source_columns }}),
     loaded AS (
         SELECT source_name FROM {{ bronze_lineage }}
         UNION ALL
         SELECT source_name FROM {{ ingested_records }}
     ),
     bronze AS (
         SELECT source_name, count(loaded.source_name) AS row_count
         FROM sources
         LEFT JOIN loaded USING (source_name)
         GROUP BY source_name
     ),
     gold AS (
         WITH bronze_orders AS (FROM all_orders),
              bronze_customers AS (FROM all_customers),
              bronze_items AS (FROM all_items),
              bronze_payments AS (FROM all_payments),
              bronze_reviews AS (FROM all_reviews)
         SELECT mart, row_count FROM {{ gold_publish }}
     )
SELECT 'bronze' AS layer, source_name AS table_name, row_count FROM bronze
UNION ALL
SELECT 'silver', source_name, row_count FROM bronze WHERE source_name <> 'orders'
UNION ALL
SELECT 'silver', 'orders', count(*) FROM (SELECT DISTINCT order_id FROM all_orders)
UNION ALL
SELECT 'gold', mart, row_count FROM gold
