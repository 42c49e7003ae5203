-- The orders whose payments differ from their items.
WITH billed AS (
    SELECT order_id, CAST(sum(item_cents) AS BIGINT) AS billed_cents
    FROM {{ priced_items }}
    GROUP BY order_id
), paid AS (
    SELECT order_id, CAST(coalesce(
        sum(round(CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(34, 16)) * 100)), 0
    ) AS BIGINT) AS paid_cents
    FROM {{ keyed_payments }}
    GROUP BY order_id
)
SELECT order_id, billed_cents, paid_cents, paid_cents - billed_cents AS gap_cents,
       CASE WHEN billed_cents IS NULL THEN 'no_items'
            WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN gap_cents < 0 THEN 'underpaid'
            WHEN gap_cents > 0 THEN 'overpaid' END AS finding
FROM {{ keyed_orders }}
LEFT JOIN billed USING (order_id)
LEFT JOIN paid USING (order_id)
WHERE finding IS NOT NULL
