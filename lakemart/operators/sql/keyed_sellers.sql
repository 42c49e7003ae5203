-- The first arrival of each business key among the typed sellers.
SELECT *
FROM {{ typed_sellers }}
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
