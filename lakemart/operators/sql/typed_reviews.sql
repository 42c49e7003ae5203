-- Every reviews row with its text stripped and its values parsed.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(review_id, {{ padding_pattern }}, '', 'g') AS review_id,
        regexp_replace(order_id, {{ padding_pattern }}, '', 'g') AS order_id,
        regexp_replace(review_score, {{ padding_pattern }}, '', 'g') AS review_score,
        regexp_replace(review_creation_date, {{ padding_pattern }}, '', 'g')
            AS review_creation_date,
        regexp_replace(review_answer_timestamp, {{ padding_pattern }}, '', 'g')
            AS review_answer_timestamp
    )
    FROM bronze_reviews
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(review_score, {{ number_pattern }}) AS DOUBLE) AS review_score,
    TRY_CAST(regexp_extract(review_creation_date, {{ time_pattern }}) AS TIMESTAMP)
        AS review_creation_date,
    TRY_CAST(regexp_extract(review_answer_timestamp, {{ time_pattern }}) AS TIMESTAMP)
        AS review_answer_timestamp
)
FROM stripped
