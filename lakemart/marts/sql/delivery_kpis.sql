-- Overall delivery figures.
SELECT count(*) AS delivered_orders,
       avg(delivery_days) AS avg_delivery_days,
       median(delivery_days) AS median_delivery_days,
       count(*) FILTER (is_late) AS late_orders,
       avg(CAST(is_late AS INTEGER)) AS late_rate
FROM {{ conform_orders }}
WHERE delivery_days IS NOT NULL
