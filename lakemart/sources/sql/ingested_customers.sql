-- The archived customers records as Bronze rows.
SELECT row_id,
       fields['customer_id'] AS customer_id,
       fields['customer_unique_id'] AS customer_unique_id,
       fields['customer_zip_code_prefix'] AS customer_zip_code_prefix,
       fields['customer_city'] AS customer_city,
       fields['customer_state'] AS customer_state,
       ingestion_timestamp, ingestion_date, source_file, data_source
FROM {{ ingested_records }}
WHERE source_name = 'customers'
