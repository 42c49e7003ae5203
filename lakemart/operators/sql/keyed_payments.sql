-- The first arrival of each business key among the typed payments.
SELECT *
FROM {{ typed_payments }}
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential ORDER BY ingestion_timestamp, source_file, row_id
) = 1
