-- The archived payments records as Bronze rows.
SELECT row_id,
       fields['order_id'] AS order_id,
       fields['payment_sequential'] AS payment_sequential,
       fields['payment_type'] AS payment_type,
       fields['payment_installments'] AS payment_installments,
       fields['payment_value'] AS payment_value,
       ingestion_timestamp, ingestion_date, source_file, data_source
FROM {{ ingested_records }}
WHERE source_name = 'payments'
