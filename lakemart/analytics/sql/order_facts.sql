-- Each order with its customer, delivery and the totals of its items, payments and reviews.
WITH sold AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
           sum(item_total) AS amount
    FROM {{ priced_items }}
    GROUP BY order_id
), payments AS (
    SELECT order_id, sum(payment_value) AS amount FROM {{ keyed_payments }} GROUP BY order_id
), scores AS (
    SELECT order_id, avg(review_score) AS avg_review_score
    FROM {{ keyed_reviews }}
    GROUP BY order_id
)
SELECT order_id, order_purchase_date, order_status, customer_unique_id, customer_state,
       coalesce(sold.items, 0) AS item_count, coalesce(sold.sellers, 0) AS seller_count,
       coalesce(sold.amount, 0) AS revenue, coalesce(payments.amount, 0) AS paid,
       avg_review_score, delivery_days, is_late
FROM {{ measured_orders }}
LEFT JOIN {{ keyed_customers }} USING (customer_id)
LEFT JOIN sold USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN scores USING (order_id)
