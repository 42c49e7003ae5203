-- The first arrival of each business key among the typed categories.
SELECT *
FROM {{ typed_categories }}
WHERE product_category_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_category_name ORDER BY ingestion_timestamp, source_file, row_id
) = 1
