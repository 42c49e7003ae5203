-- Units and revenue per purchase day, with each order and item counted once.
SELECT order_purchase_date, count(*) AS units, sum(item_total) AS revenue
FROM {{ priced_items }}
JOIN {{ measured_orders }} USING (order_id)
WHERE order_purchase_date IS NOT NULL
GROUP BY order_purchase_date
