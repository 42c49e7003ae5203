-- Every products row with its text stripped and its values parsed.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(product_id, {{ padding_pattern }}, '', 'g') AS product_id,
        regexp_replace(product_category_name, {{ padding_pattern }}, '', 'g')
            AS product_category_name,
        regexp_replace(product_name_lenght, {{ padding_pattern }}, '', 'g')
            AS product_name_lenght,
        regexp_replace(product_description_lenght, {{ padding_pattern }}, '', 'g')
            AS product_description_lenght,
        regexp_replace(product_photos_qty, {{ padding_pattern }}, '', 'g') AS product_photos_qty,
        regexp_replace(product_weight_g, {{ padding_pattern }}, '', 'g') AS product_weight_g,
        regexp_replace(product_length_cm, {{ padding_pattern }}, '', 'g') AS product_length_cm,
        regexp_replace(product_height_cm, {{ padding_pattern }}, '', 'g') AS product_height_cm,
        regexp_replace(product_width_cm, {{ padding_pattern }}, '', 'g') AS product_width_cm
    )
    FROM bronze_products
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(product_name_lenght, {{ number_pattern }}) AS DOUBLE)
        AS product_name_lenght,
    TRY_CAST(regexp_extract(product_description_lenght, {{ number_pattern }}) AS DOUBLE)
        AS product_description_lenght,
    TRY_CAST(regexp_extract(product_photos_qty, {{ number_pattern }}) AS DOUBLE)
        AS product_photos_qty,
    TRY_CAST(regexp_extract(product_weight_g, {{ number_pattern }}) AS DOUBLE)
        AS product_weight_g,
    TRY_CAST(regexp_extract(product_length_cm, {{ number_pattern }}) AS DOUBLE)
        AS product_length_cm,
    TRY_CAST(regexp_extract(product_height_cm, {{ number_pattern }}) AS DOUBLE)
        AS product_height_cm,
    TRY_CAST(regexp_extract(product_width_cm, {{ number_pattern }}) AS DOUBLE)
        AS product_width_cm
)
FROM stripped
