-- Active persons and revenue per month of first purchase and month since.
WITH purchases AS (
    SELECT *, CAST(date_trunc(
        'month', min(order_purchase_date) OVER (PARTITION BY customer_unique_id)
    ) AS DATE) AS cohort_month
    FROM {{ customer_orders }}
    WHERE order_purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases
    GROUP BY ALL
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, order_purchase_date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_unique_id) AS active_persons,
       active_persons / cohort_size AS retention, sum(amount) AS revenue
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
