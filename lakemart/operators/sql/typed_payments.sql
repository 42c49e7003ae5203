-- Every payments row with its text stripped and its values parsed.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(order_id, {{ padding_pattern }}, '', 'g') AS order_id,
        regexp_replace(payment_sequential, {{ padding_pattern }}, '', 'g') AS payment_sequential,
        regexp_replace(payment_type, {{ padding_pattern }}, '', 'g') AS payment_type,
        regexp_replace(payment_installments, {{ padding_pattern }}, '', 'g')
            AS payment_installments,
        regexp_replace(payment_value, {{ padding_pattern }}, '', 'g') AS payment_value
    )
    FROM bronze_payments
)
SELECT * REPLACE (
    CASE WHEN TRY_CAST(regexp_extract(payment_sequential, {{ number_pattern }}) AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(payment_sequential AS DOUBLE) AS BIGINT) END
        AS payment_sequential,
    CASE WHEN TRY_CAST(regexp_extract(payment_installments, {{ number_pattern }}) AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(payment_installments AS DOUBLE) AS BIGINT) END
        AS payment_installments,
    TRY_CAST(regexp_extract(payment_value, {{ number_pattern }}) AS DOUBLE) AS payment_value
)
FROM stripped
