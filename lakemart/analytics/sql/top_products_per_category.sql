-- The ten best-selling products of each category.
SELECT product_category_name,
       CAST(row_number() OVER (
           PARTITION BY product_category_name ORDER BY revenue_cents DESC, product_id
       ) AS INTEGER) AS sales_rank,
       product_id, units, revenue_cents
FROM {{ product_sales }}
LEFT JOIN {{ keyed_products }} USING (product_id)
QUALIFY sales_rank <= 10
