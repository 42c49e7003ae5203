-- The delivery figures over the orders loaded up to each load day.
WITH load_days AS (
    SELECT DISTINCT CAST(ingestion_timestamp AS DATE) AS as_of_date FROM bronze_orders
), deliveries AS (
    SELECT CAST(ingestion_timestamp AS DATE) AS loaded_on, delivery_days, is_late
    FROM {{ conform_orders }}
    JOIN bronze_orders USING (row_id)
    WHERE delivery_days IS NOT NULL
)
SELECT as_of_date, count(delivery_days) AS delivered_orders,
       avg(delivery_days) AS avg_delivery_days, count(*) FILTER (is_late) AS late_orders,
       avg(CAST(is_late AS INTEGER)) AS late_rate
FROM load_days
LEFT JOIN deliveries ON loaded_on <= as_of_date
GROUP BY as_of_date
