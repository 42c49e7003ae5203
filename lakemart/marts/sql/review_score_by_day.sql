-- The mean review score per purchase day.
SELECT order_purchase_date, avg(review_score) AS avg_review_score
FROM {{ typed_reviews }}
JOIN {{ conform_orders }} USING (order_id)
WHERE order_purchase_date IS NOT NULL AND review_score IS NOT NULL
GROUP BY order_purchase_date
ORDER BY order_purchase_date
