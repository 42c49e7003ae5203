-- The count and share of orders in each status.
SELECT order_status, count(*) AS orders_count, count(*) / sum(count(*)) OVER () AS orders_share
FROM {{ conform_orders }}
GROUP BY order_status
ORDER BY orders_count DESC
