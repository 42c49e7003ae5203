-- Per foreign key, the child rows with no parent and those with several.
WITH children (child, parent, key) AS (
    SELECT 'items', 'orders', order_id FROM {{ typed_items }}
    UNION ALL SELECT 'payments', 'orders', order_id FROM {{ typed_payments }}
    UNION ALL SELECT 'reviews', 'orders', order_id FROM {{ typed_reviews }}
    UNION ALL SELECT 'orders', 'customers', customer_id FROM {{ conformed_orders }}
    UNION ALL SELECT 'items', 'products', product_id FROM {{ typed_items }}
    UNION ALL SELECT 'items', 'sellers', seller_id FROM {{ typed_items }}
    UNION ALL SELECT 'products', 'categories', product_category_name FROM {{ typed_products }}
    UNION ALL SELECT 'customers', 'geolocation', customer_zip_code_prefix FROM {{ typed_customers }}
    UNION ALL SELECT 'sellers', 'geolocation', seller_zip_code_prefix FROM {{ typed_sellers }}
), parents (parent, key) AS (
    SELECT 'orders', order_id FROM {{ conformed_orders }}
    UNION ALL SELECT 'customers', customer_id FROM {{ typed_customers }}
    UNION ALL SELECT 'products', product_id FROM {{ typed_products }}
    UNION ALL SELECT 'sellers', seller_id FROM {{ typed_sellers }}
    UNION ALL SELECT 'categories', product_category_name FROM {{ typed_categories }}
    UNION ALL SELECT 'geolocation', geolocation_zip_code_prefix FROM {{ typed_geolocation }}
), links (child, parent) AS (
    VALUES ('items', 'orders'), ('payments', 'orders'), ('reviews', 'orders'),
           ('orders', 'customers'), ('items', 'products'), ('items', 'sellers'),
           ('products', 'categories'), ('customers', 'geolocation'), ('sellers', 'geolocation')
), matched AS (
    SELECT child, parent, key, coalesce(copies, 0) AS matches
    FROM children
    LEFT JOIN (SELECT parent, key, count(*) AS copies FROM parents GROUP BY ALL) USING (parent, key)
)
SELECT child, parent,
       count(matches) AS child_rows,
       count(matches) - count(key) AS null_rows,
       count(key) FILTER (matches = 0) AS orphan_rows,
       count(DISTINCT key) FILTER (matches = 0) AS orphan_keys,
       count(key) FILTER (matches > 1) AS fanout_rows
FROM links
LEFT JOIN matched USING (child, parent)
GROUP BY child, parent
