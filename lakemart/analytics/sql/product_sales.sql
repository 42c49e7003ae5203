-- Units and revenue per product, over the items whose order exists.
SELECT product_id, count(*) AS units, CAST(sum(item_cents) AS BIGINT) AS revenue_cents
FROM {{ priced_items }}
SEMI JOIN {{ keyed_orders }} USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
