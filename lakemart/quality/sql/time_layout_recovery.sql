-- The unreadable times of orders and reviews, each read in the layout that suits its column best.
WITH cells AS (
    SELECT 'orders' AS source_name, row_id, column_name, raw_value
    FROM bronze_orders UNPIVOT (raw_value FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ))
    UNION ALL
    SELECT 'reviews', row_id, column_name, raw_value
    FROM bronze_reviews
    UNPIVOT (raw_value FOR column_name IN (review_creation_date, review_answer_timestamp))
), lost AS (
    SELECT *, regexp_replace(raw_value, {{ padding_pattern }}, '', 'g') AS text FROM cells
    WHERE NOT regexp_matches(text, {{ time_pattern }}) OR try_cast(text AS TIMESTAMP) IS NULL
), candidates(place, layout, pattern, parts) AS (
    VALUES (1, 'MM/DD/YYYY', '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
           (2, 'DD/MM/YYYY', '^(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1'),
           (3, 'YYYY/MM/DD', '^(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3')
), readings AS (
    SELECT *, regexp_replace(text, pattern, parts) AS iso,
           CASE WHEN regexp_matches(iso, {{ time_pattern }}) THEN try_cast(iso AS TIMESTAMP) END
               AS recovered_time
    FROM lost, candidates
), chosen AS (
    SELECT column_name, place, count(recovered_time) AS n FROM readings GROUP BY column_name, place
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, place) = 1
)
SELECT source_name, row_id, column_name, raw_value, CASE WHEN n > 0 THEN layout END AS layout,
       recovered_time
FROM readings JOIN chosen USING (column_name, place)
