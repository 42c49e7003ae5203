-- Conformed orders with their purchase day, delivery days and lateness.
SELECT * EXCLUDE (ingestion_timestamp, ingestion_date, source_file, data_source),
       CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
           AS delivery_days,
       CASE WHEN delivery_days IS NOT NULL
            THEN coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
       END AS is_late
FROM {{ conformed_orders }}
