-- Every customers row with its text stripped.
SELECT * REPLACE (
    regexp_replace(customer_id, {{ padding_pattern }}, '', 'g') AS customer_id,
    regexp_replace(customer_unique_id, {{ padding_pattern }}, '', 'g') AS customer_unique_id,
    regexp_replace(customer_zip_code_prefix, {{ padding_pattern }}, '', 'g')
        AS customer_zip_code_prefix,
    regexp_replace(customer_city, {{ padding_pattern }}, '', 'g') AS customer_city,
    regexp_replace(customer_state, {{ padding_pattern }}, '', 'g') AS customer_state
)
FROM bronze_customers
