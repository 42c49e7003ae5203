-- Order rows per purchase day and status.
SELECT order_purchase_date, order_status, count(*) AS orders_count
FROM {{ conform_orders }}
WHERE order_purchase_date IS NOT NULL AND order_status IS NOT NULL
GROUP BY ALL
ORDER BY ALL
