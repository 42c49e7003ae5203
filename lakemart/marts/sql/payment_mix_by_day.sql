-- The amount paid per purchase day and payment type.
SELECT order_purchase_date, payment_type, coalesce(sum(payment_value), 0) AS payment_value_sum
FROM {{ typed_payments }}
JOIN {{ conform_orders }} USING (order_id)
WHERE order_purchase_date IS NOT NULL AND payment_type IS NOT NULL
GROUP BY ALL
ORDER BY ALL
