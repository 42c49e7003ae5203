-- The first arrival of each raw order id.
SELECT *
FROM bronze_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
