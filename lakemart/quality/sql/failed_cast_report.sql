-- The unreadable values of each number and time column.
WITH targets (source_name, column_name, target_type) AS (
    VALUES
        ('orders', 'order_purchase_timestamp', 'time'),
        ('orders', 'order_approved_at', 'time'),
        ('orders', 'order_delivered_carrier_date', 'time'),
        ('orders', 'order_delivered_customer_date', 'time'),
        ('orders', 'order_estimated_delivery_date', 'time'),
        ('products', 'product_name_lenght', 'number'),
        ('products', 'product_description_lenght', 'number'),
        ('products', 'product_photos_qty', 'number'),
        ('products', 'product_weight_g', 'number'),
        ('products', 'product_length_cm', 'number'),
        ('products', 'product_height_cm', 'number'),
        ('products', 'product_width_cm', 'number'),
        ('geolocation', 'geolocation_lat', 'number'),
        ('geolocation', 'geolocation_lng', 'number'),
        ('items', 'order_item_id', 'whole'),
        ('items', 'price', 'number'),
        ('items', 'freight_value', 'number'),
        ('payments', 'payment_sequential', 'whole'),
        ('payments', 'payment_installments', 'whole'),
        ('payments', 'payment_value', 'number'),
        ('reviews', 'review_score', 'number'),
        ('reviews', 'review_creation_date', 'time'),
        ('reviews', 'review_answer_timestamp', 'time')
), checked AS (
    SELECT source_name, column_name, value, count(*) AS occurrences,
           regexp_replace(value, {{ padding_pattern }}, '', 'g') AS stripped,
           TRY_CAST(regexp_extract(stripped, {{ number_pattern }}) AS DOUBLE) AS as_number,
           CASE target_type
               WHEN 'number' THEN as_number IS NULL
               WHEN 'whole' THEN as_number IS NULL OR as_number % 1 <> 0
               ELSE TRY_CAST(regexp_extract(stripped, {{ time_pattern }}) AS TIMESTAMP) IS NULL
           END AS failed
    FROM targets
    JOIN {{ raw_cells }} USING (source_name, column_name)
    WHERE value IS NOT NULL
    GROUP BY source_name, column_name, target_type, value
)
SELECT source_name, column_name, target_type,
       CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS filled_values,
       CAST(coalesce(sum(occurrences) FILTER (failed), 0) AS BIGINT) AS failed_values,
       failed_values / nullif(filled_values, 0) AS failure_rate,
       first(value ORDER BY occurrences DESC, value) FILTER (failed) AS top_failure
FROM targets
LEFT JOIN checked USING (source_name, column_name)
GROUP BY source_name, column_name, target_type
