-- The first arrival of each business key among the typed customers.
SELECT *
FROM {{ typed_customers }}
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY ingestion_timestamp, source_file, row_id
) = 1
