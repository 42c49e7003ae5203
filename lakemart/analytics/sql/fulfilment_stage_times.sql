-- The duration of each stage of an order, per customer state.
WITH stages AS (
    SELECT customer_state,
           unnest(['approval', 'handling', 'transit', 'total']) AS stage,
           unnest([
               epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp),
               epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at),
               epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date),
               epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)
           ]) / 86400e6 AS duration
    FROM {{ keyed_orders }}
    LEFT JOIN {{ keyed_customers }} USING (customer_id)
)
SELECT customer_state, stage, count(*) AS orders, avg(duration) AS avg_days,
       quantile_cont(duration, 0.5) AS median_days, quantile_cont(duration, 0.9) AS p90_days
FROM stages
WHERE duration IS NOT NULL
GROUP BY customer_state, stage
