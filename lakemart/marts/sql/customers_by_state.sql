-- Distinct persons per state.
SELECT customer_state, count(DISTINCT customer_unique_id) AS customers_count
FROM {{ typed_customers }}
WHERE customer_state IS NOT NULL
GROUP BY customer_state
ORDER BY customers_count DESC
