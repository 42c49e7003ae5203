-- Orders by the status of their first and of their last arrival.
SELECT first_status, order_status AS latest_status, count(*) AS orders,
       first_status IS DISTINCT FROM order_status AS is_stale
FROM {{ silver_orders_upsert_latest }}
GROUP BY first_status, order_status
