-- The orders open and overdue at the end of each day.
WITH live AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS purchased,
           CAST(order_delivered_customer_date AS DATE) AS delivered,
           CAST(order_estimated_delivery_date AS DATE) AS due
    FROM {{ silver_orders_upsert_latest }}
    WHERE order_purchase_timestamp IS NOT NULL
      AND (order_status IS NULL OR order_status NOT IN ('canceled', 'out_of_stock'))
), calendar AS (
    SELECT CAST(unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY)) AS DATE)
        AS backlog_date
    FROM live
)
SELECT backlog_date, count(purchased) AS open_orders,
       count(*) FILTER (due <= backlog_date) AS overdue_orders
FROM calendar
LEFT JOIN live ON purchased <= backlog_date AND backlog_date < coalesce(delivered, 'infinity')
GROUP BY backlog_date
