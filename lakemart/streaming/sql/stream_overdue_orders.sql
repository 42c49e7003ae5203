-- The orders that are undelivered and past their estimate at the time of the latest load.
WITH states AS (
    SELECT *, (SELECT max(ingestion_timestamp) FROM bronze_orders) AS clock
    FROM {{ silver_orders_upsert_latest }}
)
SELECT order_id, order_status, order_estimated_delivery_date,
       (epoch_us(clock) - epoch_us(order_estimated_delivery_date)) / 86400e6 AS days_overdue
FROM states
WHERE order_delivered_customer_date IS NULL
  AND order_estimated_delivery_date < clock
  AND (order_status IS NULL OR order_status NOT IN ('canceled', 'out_of_stock'))
