-- The typed orders that are the first arrival of their raw id.
SELECT *
FROM {{ typed_orders }}
SEMI JOIN {{ silver_orders }} USING (ingestion_timestamp, source_file, row_id)
