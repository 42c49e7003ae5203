-- Sales per month and category.
WITH monthly AS (
    SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
           coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
           count(*) AS units, count(DISTINCT order_id) AS orders, sum(item_total) AS revenue
    FROM {{ priced_items }}
    JOIN {{ measured_orders }} USING (order_id)
    LEFT JOIN {{ keyed_products }} USING (product_id)
    LEFT JOIN {{ keyed_categories }} USING (product_category_name)
    WHERE order_purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN round(sum(revenue) OVER months, 2) <> 0
               THEN revenue / sum(revenue) OVER months END AS revenue_share
FROM monthly
WINDOW months AS (PARTITION BY purchase_month)
