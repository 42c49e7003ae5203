-- Each keyed order with its customer, if any, and the total of its items.
SELECT o.*, c.customer_unique_id, c.customer_state, c.customer_city, c.customer_zip_code_prefix,
       coalesce(amount, 0) AS amount, coalesce(cents, 0) AS cents
FROM {{ measured_orders }} AS o
LEFT JOIN {{ keyed_customers }} AS c USING (customer_id)
LEFT JOIN (
    SELECT order_id, sum(item_total) AS amount, sum(item_cents) AS cents
    FROM {{ priced_items }}
    GROUP BY order_id
) USING (order_id)
