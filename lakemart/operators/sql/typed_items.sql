-- Every items row with its text stripped and its values parsed.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(order_id, {{ padding_pattern }}, '', 'g') AS order_id,
        regexp_replace(order_item_id, {{ padding_pattern }}, '', 'g') AS order_item_id,
        regexp_replace(product_id, {{ padding_pattern }}, '', 'g') AS product_id,
        regexp_replace(seller_id, {{ padding_pattern }}, '', 'g') AS seller_id,
        regexp_replace(price, {{ padding_pattern }}, '', 'g') AS price,
        regexp_replace(freight_value, {{ padding_pattern }}, '', 'g') AS freight_value
    )
    FROM bronze_items
)
SELECT * REPLACE (
    CASE WHEN TRY_CAST(regexp_extract(order_item_id, {{ number_pattern }}) AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(order_item_id AS DOUBLE) AS BIGINT) END AS order_item_id,
    TRY_CAST(regexp_extract(price, {{ number_pattern }}) AS DOUBLE) AS price,
    TRY_CAST(regexp_extract(freight_value, {{ number_pattern }}) AS DOUBLE) AS freight_value
)
FROM stripped
