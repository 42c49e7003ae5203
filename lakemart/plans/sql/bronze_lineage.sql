-- The source and lineage of every Bronze row.
SELECT source_name, ingestion_timestamp, ingestion_date, source_file
FROM (
    SELECT 'orders' AS source_name, * FROM bronze_orders
    UNION ALL BY NAME SELECT 'customers' AS source_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'products' AS source_name, * FROM bronze_products
    UNION ALL BY NAME SELECT 'sellers' AS source_name, * FROM bronze_sellers
    UNION ALL BY NAME SELECT 'marketing' AS source_name, * FROM bronze_marketing
    UNION ALL BY NAME SELECT 'geolocation' AS source_name, * FROM bronze_geolocation
    UNION ALL BY NAME SELECT 'items' AS source_name, * FROM bronze_items
    UNION ALL BY NAME SELECT 'payments' AS source_name, * FROM bronze_payments
    UNION ALL BY NAME SELECT 'reviews' AS source_name, * FROM bronze_reviews
    UNION ALL BY NAME SELECT 'categories' AS source_name, * FROM bronze_categories
)
