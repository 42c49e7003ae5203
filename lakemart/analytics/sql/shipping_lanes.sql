-- Volume, freight and delivery from each seller state to each customer state.
WITH shipments AS (
    SELECT seller_state, customer_state, order_id, delivery_days, is_late,
           count(*) AS units, sum(freight_value) AS freight
    FROM {{ keyed_items }}
    JOIN {{ measured_orders }} USING (order_id)
    LEFT JOIN {{ keyed_customers }} USING (customer_id)
    LEFT JOIN {{ keyed_sellers }} USING (seller_id)
    GROUP BY ALL
)
SELECT seller_state, customer_state, CAST(sum(units) AS BIGINT) AS units,
       coalesce(sum(freight), 0) AS freight, count(*) AS orders,
       count(delivery_days) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
       avg(CAST(is_late AS INTEGER)) AS late_rate
FROM shipments
GROUP BY seller_state, customer_state
