-- Every categories row with its text stripped.
SELECT * REPLACE (
    regexp_replace(product_category_name, {{ padding_pattern }}, '', 'g')
        AS product_category_name,
    regexp_replace(product_category_name_english, {{ padding_pattern }}, '', 'g')
        AS product_category_name_english
)
FROM bronze_categories
