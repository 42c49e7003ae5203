-- Every keyed item with the arrival numbers of its customer, product and seller, and their labels.
WITH customers AS (
    SELECT *, row_number() OVER (ORDER BY ingestion_timestamp, source_file, row_id) AS number
    FROM {{ keyed_customers }}
), products AS (
    SELECT *, row_number() OVER (ORDER BY ingestion_timestamp, source_file, row_id) AS number
    FROM {{ keyed_products }}
), sellers AS (
    SELECT *, row_number() OVER (ORDER BY ingestion_timestamp, source_file, row_id) AS number
    FROM {{ keyed_sellers }}
)
SELECT order_id, order_item_id, order_purchase_timestamp::DATE AS order_purchase_date, order_status,
       coalesce(customers.number, 0) AS customer_key,
       coalesce(products.number, 0) AS product_key,
       coalesce(sellers.number, 0) AS seller_key,
       price, freight_value, customer_state, seller_state,
       coalesce(product_category_name_english, product_category_name) AS category
FROM {{ keyed_items }}
LEFT JOIN {{ keyed_orders }} USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN {{ keyed_categories }} USING (product_category_name)
