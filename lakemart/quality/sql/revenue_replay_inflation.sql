-- Monthly sales as published and with repeats removed.
WITH sales AS (
    SELECT true AS published, order_purchase_date, coalesce(price + freight_value, 0) AS amount
    FROM {{ typed_items }}
    JOIN {{ conform_orders }} USING (order_id)
    UNION ALL
    SELECT false, order_purchase_date, item_total
    FROM {{ priced_items }}
    JOIN {{ measured_orders }} USING (order_id)
)
SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
       count(*) FILTER (published) AS published_items,
       count(*) FILTER (NOT published) AS deduplicated_items,
       coalesce(sum(amount) FILTER (published), 0) AS published_revenue,
       coalesce(sum(amount) FILTER (NOT published), 0) AS deduplicated_revenue,
       CASE WHEN round(deduplicated_revenue, 2) <> 0
            THEN published_revenue / deduplicated_revenue END AS inflation
FROM sales
WHERE order_purchase_date IS NOT NULL
GROUP BY purchase_month
