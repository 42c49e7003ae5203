-- Daily revenue over the number of all that day's orders.
WITH counts AS (
    SELECT order_purchase_date, count(DISTINCT order_id) AS orders
    FROM {{ conform_orders }}
    GROUP BY order_purchase_date
)
SELECT order_purchase_date, revenue, orders, revenue / orders AS aov
FROM {{ revenue_by_day }}
LEFT JOIN counts USING (order_purchase_date)
ORDER BY order_purchase_date
