-- The archived orders records as Bronze rows.
SELECT row_id,
       fields['order_id'] AS order_id,
       fields['customer_id'] AS customer_id,
       fields['order_status'] AS order_status,
       fields['order_purchase_timestamp'] AS order_purchase_timestamp,
       fields['order_approved_at'] AS order_approved_at,
       fields['order_delivered_carrier_date'] AS order_delivered_carrier_date,
       fields['order_delivered_customer_date'] AS order_delivered_customer_date,
       fields['order_estimated_delivery_date'] AS order_estimated_delivery_date,
       ingestion_timestamp, ingestion_date, source_file, data_source
FROM {{ ingested_records }}
WHERE source_name = 'orders'
