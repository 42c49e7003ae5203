-- The pairs of products that share at least two orders.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders,
           count(DISTINCT order_id) OVER () AS baskets
    FROM {{ basket_contents }}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       orders_both / a.baskets AS support,
       orders_both / a.orders AS confidence,
       orders_both * a.baskets / (a.orders * b.orders) AS lift
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.baskets
HAVING count(*) >= 2
