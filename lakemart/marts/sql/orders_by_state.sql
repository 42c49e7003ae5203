-- Distinct orders per customer state.
SELECT customer_state, count(DISTINCT order_id) AS orders_count
FROM {{ conform_orders }}
JOIN {{ typed_customers }} USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY customer_state
ORDER BY orders_count DESC
