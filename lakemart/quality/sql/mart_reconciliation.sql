-- Totals that two marts should agree on, or in which one may only fall short.
WITH checks (check_name, left_sum, right_sum) AS (
    SELECT 'dated_orders',
           (SELECT sum(orders_count) FROM {{ order_status_share }}),
           (SELECT sum(orders_count) FROM {{ orders_by_day }})
    UNION ALL
    SELECT 'located_orders',
           (SELECT sum(orders_count) FROM {{ order_status_share }}),
           (SELECT sum(orders_count) FROM {{ orders_by_state }})
    UNION ALL
    SELECT 'located_deliveries',
           (SELECT sum(delivered_orders) FROM {{ delivery_kpis }}),
           (SELECT sum(delivered_orders) FROM {{ delivery_kpis_by_state }})
    UNION ALL
    SELECT 'revenue_days',
           (SELECT count(*) FROM {{ dim_date }}),
           (SELECT count(*) FROM {{ revenue_by_day }})
    UNION ALL
    SELECT 'review_days',
           (SELECT count(*) FROM {{ dim_date }}),
           (SELECT count(*) FROM {{ review_score_by_day }})
    UNION ALL
    SELECT 'aov_days',
           (SELECT count(*) FROM {{ revenue_by_day }}),
           (SELECT count(*) FROM {{ aov_by_day }})
)
SELECT check_name,
       CAST(coalesce(left_sum, 0) AS BIGINT) AS left_total,
       CAST(coalesce(right_sum, 0) AS BIGINT) AS right_total,
       left_total - right_total AS gap,
       CASE check_name WHEN 'aov_days' THEN gap = 0 ELSE gap >= 0 END AS passed
FROM checks
