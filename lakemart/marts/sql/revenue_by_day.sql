-- Price plus freight per purchase day.
SELECT order_purchase_date, coalesce(sum(price + freight_value), 0) AS revenue
FROM {{ typed_items }}
JOIN {{ conform_orders }} USING (order_id)
WHERE order_purchase_date IS NOT NULL
GROUP BY order_purchase_date
ORDER BY order_purchase_date
