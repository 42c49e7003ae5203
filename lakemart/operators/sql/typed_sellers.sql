-- Every sellers row with its text stripped.
SELECT * REPLACE (
    regexp_replace(seller_id, {{ padding_pattern }}, '', 'g') AS seller_id,
    regexp_replace(seller_zip_code_prefix, {{ padding_pattern }}, '', 'g')
        AS seller_zip_code_prefix,
    regexp_replace(seller_city, {{ padding_pattern }}, '', 'g') AS seller_city,
    regexp_replace(seller_state, {{ padding_pattern }}, '', 'g') AS seller_state
)
FROM bronze_sellers
