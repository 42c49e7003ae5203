-- The conformed orders that break a rule, with every rule they break.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, row_id
    ) AS copy_no
    FROM {{ conformed_orders }}
)
SELECT row_id, order_id, concat_ws(
    ',',
    CASE WHEN order_id IS NULL OR order_id = '' THEN 'no_order_id' END,
    CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'no_customer_id' END,
    CASE WHEN order_id IS NOT NULL AND copy_no > 1 THEN 'repeated_id' END,
    CASE WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' END,
    CASE WHEN order_approved_at < order_purchase_timestamp
           OR order_delivered_carrier_date < order_purchase_timestamp
           OR order_delivered_carrier_date < order_approved_at
           OR order_delivered_customer_date < order_purchase_timestamp
           OR order_delivered_customer_date < order_approved_at
           OR order_delivered_customer_date < order_delivered_carrier_date
         THEN 'times_backwards' END,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
         THEN 'no_delivery_time' END
) AS reasons
FROM numbered
WHERE reasons <> ''
