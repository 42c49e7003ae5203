-- Each seller's sales, punctuality and review score.
WITH sold AS (
    SELECT seller_id, order_id, item_total, is_late
    FROM {{ priced_items }}
    JOIN {{ measured_orders }} USING (order_id)
    WHERE seller_id IS NOT NULL
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold)
    JOIN {{ keyed_reviews }} USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, seller_state, count(*) AS units, sum(item_total) AS revenue,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (is_late IS NOT NULL) AS delivered_orders,
       count(DISTINCT order_id) FILTER (is_late) / nullif(delivered_orders, 0) AS late_rate,
       avg_review_score
FROM sold
LEFT JOIN {{ keyed_sellers }} USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY seller_id, seller_state, avg_review_score
