-- Recency, orders and spend of each person.
SELECT customer_unique_id,
       CAST(max(max(order_purchase_date)) OVER () - max(order_purchase_date) AS INTEGER)
           AS recency_days,
       count(*) AS orders, sum(amount) AS spend, CAST(sum(cents) AS BIGINT) AS spend_cents
FROM {{ customer_orders }}
WHERE order_purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
