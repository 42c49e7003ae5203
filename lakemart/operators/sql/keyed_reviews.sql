-- The first arrival of each business key among the typed reviews.
SELECT *
FROM {{ typed_reviews }}
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
