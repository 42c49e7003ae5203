-- The archived items records as Bronze rows.
SELECT row_id,
       fields['order_id'] AS order_id,
       fields['order_item_id'] AS order_item_id,
       fields['product_id'] AS product_id,
       fields['seller_id'] AS seller_id,
       fields['shipping_limit_date'] AS shipping_limit_date,
       fields['price'] AS price,
       fields['freight_value'] AS freight_value,
       ingestion_timestamp, ingestion_date, source_file, data_source
FROM {{ ingested_records }}
WHERE source_name = 'items'
