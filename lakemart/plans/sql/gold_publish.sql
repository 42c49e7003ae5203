-- The size and control total of each mart.
WITH marts (mart, row_count, total) AS (
    SELECT 'dim_date', count(*), sum(weekday) FROM {{ dim_date }}
    UNION ALL
    SELECT 'orders_by_day', count(*), sum(orders_count) FROM {{ orders_by_day }}
    UNION ALL
    SELECT 'order_status_share', count(*), sum(orders_count) FROM {{ order_status_share }}
    UNION ALL
    SELECT 'delivery_kpis', count(*), sum(median_delivery_days) FROM {{ delivery_kpis }}
    UNION ALL
    SELECT 'revenue_by_day', count(*), sum(revenue) FROM {{ revenue_by_day }}
    UNION ALL
    SELECT 'aov_by_day', count(*), sum(aov) FROM {{ aov_by_day }}
    UNION ALL
    SELECT 'payment_mix_by_day', count(*), sum(payment_value_sum) FROM {{ payment_mix_by_day }}
    UNION ALL
    SELECT 'review_score_by_day', count(*), sum(avg_review_score) FROM {{ review_score_by_day }}
    UNION ALL
    SELECT 'customers_by_state', count(*), sum(customers_count) FROM {{ customers_by_state }}
    UNION ALL
    SELECT 'orders_by_state', count(*), sum(orders_count) FROM {{ orders_by_state }}
    UNION ALL
    SELECT 'delivery_kpis_by_state', count(*), sum(late_rate) FROM {{ delivery_kpis_by_state }}
)
SELECT mart, row_count, row_count AS csv_row_count, CAST(coalesce(total, 0) AS DOUBLE) AS total
FROM marts
