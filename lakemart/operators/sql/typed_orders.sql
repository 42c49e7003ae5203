-- Every orders row with its text stripped and its values parsed.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(order_id, {{ padding_pattern }}, '', 'g') AS order_id,
        regexp_replace(customer_id, {{ padding_pattern }}, '', 'g') AS customer_id,
        regexp_replace(order_status, {{ padding_pattern }}, '', 'g') AS order_status,
        regexp_replace(order_purchase_timestamp, {{ padding_pattern }}, '', 'g')
            AS order_purchase_timestamp,
        regexp_replace(order_approved_at, {{ padding_pattern }}, '', 'g') AS order_approved_at,
        regexp_replace(order_delivered_carrier_date, {{ padding_pattern }}, '', 'g')
            AS order_delivered_carrier_date,
        regexp_replace(order_delivered_customer_date, {{ padding_pattern }}, '', 'g')
            AS order_delivered_customer_date,
        regexp_replace(order_estimated_delivery_date, {{ padding_pattern }}, '', 'g')
            AS order_estimated_delivery_date
    )
    FROM bronze_orders
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(order_purchase_timestamp, {{ time_pattern }}) AS TIMESTAMP)
        AS order_purchase_timestamp,
    TRY_CAST(regexp_extract(order_approved_at, {{ time_pattern }}) AS TIMESTAMP)
        AS order_approved_at,
    TRY_CAST(regexp_extract(order_delivered_carrier_date, {{ time_pattern }}) AS TIMESTAMP)
        AS order_delivered_carrier_date,
    TRY_CAST(regexp_extract(order_delivered_customer_date, {{ time_pattern }}) AS TIMESTAMP)
        AS order_delivered_customer_date,
    TRY_CAST(regexp_extract(order_estimated_delivery_date, {{ time_pattern }}) AS TIMESTAMP)
        AS order_estimated_delivery_date
)
FROM stripped
