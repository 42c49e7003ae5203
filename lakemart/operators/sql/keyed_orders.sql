-- The first arrival of each business key among the typed orders.
SELECT *
FROM {{ typed_orders }}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
