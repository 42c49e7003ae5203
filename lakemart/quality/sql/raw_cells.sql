-- Every raw source value in Bronze, with its source and column.
SELECT 'orders' AS source_name, column_name, value
FROM bronze_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
))
UNION ALL
SELECT 'customers' AS source_name, column_name, value
FROM bronze_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
))
UNION ALL
SELECT 'products' AS source_name, column_name, value
FROM bronze_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    product_id, product_category_name, product_name_lenght, product_description_lenght,
    product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
))
UNION ALL
SELECT 'sellers' AS source_name, column_name, value
FROM bronze_sellers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    seller_id, seller_zip_code_prefix, seller_city, seller_state
))
UNION ALL
SELECT 'marketing' AS source_name, column_name, value
FROM bronze_marketing UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    campaign_id, campaign_date, channel, target_state, impressions, click_count, spend, notes
))
UNION ALL
SELECT 'geolocation' AS source_name, column_name, value
FROM bronze_geolocation UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
    geolocation_state
))
UNION ALL
SELECT 'items' AS source_name, column_name, value
FROM bronze_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
))
UNION ALL
SELECT 'payments' AS source_name, column_name, value
FROM bronze_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_id, payment_sequential, payment_type, payment_installments, payment_value
))
UNION ALL
SELECT 'reviews' AS source_name, column_name, value
FROM bronze_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
))
UNION ALL
SELECT 'categories' AS source_name, column_name, value
FROM bronze_categories UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    product_category_name, product_category_name_english
))
