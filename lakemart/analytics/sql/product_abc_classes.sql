-- Products by revenue, classed by the share that the better ones have already earned.
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank,
           sum(revenue_cents) OVER best_first AS cumulative, sum(revenue_cents) OVER () AS overall
    FROM {{ product_sales }}
    WHERE revenue_cents > 0
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, sales_rank, cumulative / overall AS cumulative_share,
       CASE WHEN (cumulative - revenue_cents) * 100 < overall * 80 THEN 'A'
            WHEN (cumulative - revenue_cents) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
