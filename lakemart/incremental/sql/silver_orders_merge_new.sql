-- The orders snapshot, with the increment in which each row arrived.
SELECT *, CASE WHEN ingestion_timestamp < '2022-07-01' THEN 1
               WHEN ingestion_timestamp < '2022-12-01' THEN 2
               ELSE 3 END AS increment_no
FROM {{ silver_orders }}
