-- The last arrival of each order, with the status and time of its first.
SELECT order_id, row_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       ingestion_timestamp,
       first_value(order_status) OVER arrivals AS first_status,
       first_value(ingestion_timestamp) OVER arrivals AS first_seen_at
FROM {{ typed_orders }}
WHERE order_id IS NOT NULL
WINDOW arrivals AS (PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, row_id)
QUALIFY row_number() OVER arrivals = count(*) OVER (PARTITION BY order_id)
