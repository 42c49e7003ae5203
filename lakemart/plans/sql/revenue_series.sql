-- Daily revenue with each day as its midnight.
SELECT CAST(order_purchase_date AS TIMESTAMP) AS order_purchase_date, revenue
FROM {{ revenue_by_day }}
ORDER BY order_purchase_date
