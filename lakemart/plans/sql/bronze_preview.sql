-- The five order rows that arrived first.
SELECT CAST(row_number() OVER (ORDER BY ingestion_timestamp, source_file, row_id) AS INTEGER)
           AS "position",
       *
FROM bronze_orders
QUALIFY "position" <= 5
