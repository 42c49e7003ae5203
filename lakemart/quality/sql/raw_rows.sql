-- Every Bronze row as its load and the list of its raw source values.
SELECT 'orders' AS source_name, ingestion_timestamp, source_file, [
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
] AS content
FROM bronze_orders
UNION ALL
SELECT 'customers' AS source_name, ingestion_timestamp, source_file, [
    customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
] AS content
FROM bronze_customers
UNION ALL
SELECT 'products' AS source_name, ingestion_timestamp, source_file, [
    product_id, product_category_name, product_name_lenght, product_description_lenght,
    product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
] AS content
FROM bronze_products
UNION ALL
SELECT 'sellers' AS source_name, ingestion_timestamp, source_file, [
    seller_id, seller_zip_code_prefix, seller_city, seller_state
] AS content
FROM bronze_sellers
UNION ALL
SELECT 'marketing' AS source_name, ingestion_timestamp, source_file, [
    campaign_id, campaign_date, channel, target_state, impressions, click_count, spend, notes
] AS content
FROM bronze_marketing
UNION ALL
SELECT 'geolocation' AS source_name, ingestion_timestamp, source_file, [
    geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
    geolocation_state
] AS content
FROM bronze_geolocation
UNION ALL
SELECT 'items' AS source_name, ingestion_timestamp, source_file, [
    order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
] AS content
FROM bronze_items
UNION ALL
SELECT 'payments' AS source_name, ingestion_timestamp, source_file, [
    order_id, payment_sequential, payment_type, payment_installments, payment_value
] AS content
FROM bronze_payments
UNION ALL
SELECT 'reviews' AS source_name, ingestion_timestamp, source_file, [
    review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
] AS content
FROM bronze_reviews
UNION ALL
SELECT 'categories' AS source_name, ingestion_timestamp, source_file, [
    product_category_name, product_category_name_english
] AS content
FROM bronze_categories
