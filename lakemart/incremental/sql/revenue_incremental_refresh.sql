-- Daily revenue before and after the loads from December 2022 on.
WITH sales AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
           coalesce(price + freight_value, 0) AS amount,
           greatest(i.ingestion_timestamp, o.ingestion_timestamp) >= '2022-12-01' AS is_new
    FROM {{ typed_items }} AS i
    JOIN {{ conformed_orders }} AS o USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT order_purchase_date, sum(amount) FILTER (NOT is_new) AS revenue_before,
       sum(amount) AS revenue, bool_or(is_new) AS refreshed
FROM sales
GROUP BY order_purchase_date
