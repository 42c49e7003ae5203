-- What becomes of each source's rows when one per business key is kept.
WITH versions (source_name, key, content_no, ingestion_timestamp, source_file, row_id) AS (
    SELECT 'orders', [order_id], dense_rank() OVER (ORDER BY
        customer_id, order_status, order_purchase_timestamp, order_approved_at,
        order_delivered_carrier_date, order_delivered_customer_date,
        order_estimated_delivery_date
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_orders }}
    UNION ALL
    SELECT 'customers', [customer_id], dense_rank() OVER (ORDER BY
        customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_customers }}
    UNION ALL
    SELECT 'products', [product_id], dense_rank() OVER (ORDER BY
        product_category_name, product_name_lenght, product_description_lenght,
        product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
        product_width_cm
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_products }}
    UNION ALL
    SELECT 'sellers', [seller_id], dense_rank() OVER (ORDER BY
        seller_zip_code_prefix, seller_city, seller_state
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_sellers }}
    UNION ALL
    SELECT 'items', [order_id, CAST(order_item_id AS VARCHAR)], dense_rank() OVER (ORDER BY
        product_id, seller_id, shipping_limit_date, price, freight_value
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_items }}
    UNION ALL
    SELECT 'payments', [order_id, CAST(payment_sequential AS VARCHAR)], dense_rank() OVER (ORDER BY
        payment_type, payment_installments, payment_value
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_payments }}
    UNION ALL
    SELECT 'reviews', [review_id, order_id], dense_rank() OVER (ORDER BY
        review_score, review_comment_title, review_comment_message, review_creation_date,
        review_answer_timestamp
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_reviews }}
    UNION ALL
    SELECT 'categories', [product_category_name], dense_rank() OVER (ORDER BY
        product_category_name_english
    ), ingestion_timestamp, source_file, row_id
    FROM {{ typed_categories }}
), checked AS (
    SELECT source_name, CASE
        WHEN list_count(key) < len(key) THEN 'null_key'
        WHEN row_number() OVER arrivals = 1 THEN 'kept'
        WHEN content_no = first_value(content_no) OVER arrivals THEN 'repeat'
        ELSE 'conflict'
    END AS outcome
    FROM versions
    WINDOW arrivals AS (
        PARTITION BY source_name, key ORDER BY ingestion_timestamp, source_file, row_id
    )
)
SELECT source_name,
       count(outcome) AS bronze_rows,
       count(*) FILTER (outcome = 'null_key') AS null_key_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows,
       count(*) FILTER (outcome = 'repeat') AS repeat_rows,
       count(*) FILTER (outcome = 'conflict') AS conflict_rows
FROM unnest([
    'orders', 'customers', 'products', 'sellers', 'items', 'payments', 'reviews', 'categories'
]) AS sources (source_name)
LEFT JOIN checked USING (source_name)
GROUP BY source_name
