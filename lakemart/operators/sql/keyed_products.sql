-- The first arrival of each business key among the typed products.
SELECT *
FROM {{ typed_products }}
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
