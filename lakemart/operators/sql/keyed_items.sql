-- The first arrival of each business key among the typed items.
SELECT *
FROM {{ typed_items }}
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
