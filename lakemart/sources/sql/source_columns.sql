-- The columns of each Bronze table, less position and lineage.
SELECT *
FROM (
    SELECT 'orders' AS source_name, column_name FROM (DESCRIBE FROM bronze_orders)
    UNION ALL
    SELECT 'customers' AS source_name, column_name FROM (DESCRIBE FROM bronze_customers)
    UNION ALL
    SELECT 'products' AS source_name, column_name FROM (DESCRIBE FROM bronze_products)
    UNION ALL
    SELECT 'sellers' AS source_name, column_name FROM (DESCRIBE FROM bronze_sellers)
    UNION ALL
    SELECT 'marketing' AS source_name, column_name FROM (DESCRIBE FROM bronze_marketing)
    UNION ALL
    SELECT 'geolocation' AS source_name, column_name FROM (DESCRIBE FROM bronze_geolocation)
    UNION ALL
    SELECT 'items' AS source_name, column_name FROM (DESCRIBE FROM bronze_items)
    UNION ALL
    SELECT 'payments' AS source_name, column_name FROM (DESCRIBE FROM bronze_payments)
    UNION ALL
    SELECT 'reviews' AS source_name, column_name FROM (DESCRIBE FROM bronze_reviews)
    UNION ALL
    SELECT 'categories' AS source_name, column_name FROM (DESCRIBE FROM bronze_categories)
)
WHERE column_name NOT IN (
    'row_id', 'ingestion_timestamp', 'ingestion_date', 'source_file', 'data_source'
)
