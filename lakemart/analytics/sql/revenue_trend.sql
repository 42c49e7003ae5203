-- Daily revenue without gaps, with its weekly mean, running total and the day 364 days before.
WITH daily AS {{ revenue_by_day }},
calendar AS (
    SELECT CAST(unnest(
        generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY)
    ) AS DATE) AS order_purchase_date
    FROM daily
), series AS (
    SELECT order_purchase_date, coalesce(revenue, 0) AS revenue
    FROM calendar
    LEFT JOIN daily USING (order_purchase_date)
)
SELECT *,
       avg(revenue) OVER (ORDER BY order_purchase_date ROWS 6 PRECEDING) AS revenue_7d_mean,
       sum(revenue) OVER (ORDER BY order_purchase_date) AS cumulative_revenue,
       lag(revenue, 364) OVER (ORDER BY order_purchase_date) AS revenue_year_before
FROM series
