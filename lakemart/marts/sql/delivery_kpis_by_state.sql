-- Delivery figures per customer state.
SELECT customer_state,
       count(DISTINCT order_id) AS delivered_orders,
       avg(delivery_days) AS avg_delivery_days,
       avg(CAST(is_late AS INTEGER)) AS late_rate
FROM {{ conform_orders }}
JOIN {{ typed_customers }} USING (customer_id)
WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL
GROUP BY customer_state
ORDER BY delivered_orders DESC
