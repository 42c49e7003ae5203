-- Review scores by the days between estimate and delivery.
WITH scored AS (
    SELECT order_id, review_score, order_delivered_customer_date,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
               / 86400e6 AS delay
    FROM {{ keyed_reviews }}
    JOIN {{ keyed_orders }} USING (order_id)
    WHERE review_score IS NOT NULL
)
SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN delay IS NULL THEN 'no_estimate'
            WHEN delay <= 0 THEN 'on_time'
            WHEN delay <= 3 THEN 'late_0_3'
            WHEN delay <= 7 THEN 'late_3_7'
            ELSE 'late_over_7' END AS delay_band,
       count(*) AS reviews, count(DISTINCT order_id) AS orders,
       avg(review_score) AS avg_review_score, avg(CAST(review_score <= 2 AS INTEGER)) AS low_share
FROM scored
GROUP BY delay_band
