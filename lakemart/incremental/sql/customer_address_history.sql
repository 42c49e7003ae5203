-- Each account's addresses in order, with the period in which each was valid.
WITH openings AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM {{ typed_customers }}
    WHERE customer_id IS NOT NULL
    QUALIFY address IS DISTINCT FROM lag(address) OVER (
        PARTITION BY customer_id ORDER BY ingestion_timestamp, source_file, row_id
    )
)
SELECT customer_id, CAST(row_number() OVER arrivals AS INTEGER) AS version_no,
       customer_zip_code_prefix, customer_city, customer_state,
       ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER arrivals AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW arrivals AS (PARTITION BY customer_id ORDER BY ingestion_timestamp, source_file, row_id)
