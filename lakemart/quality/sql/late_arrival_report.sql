-- Child rows by the days between their order's load and their own.
WITH children AS (
    SELECT 'items' AS source_name, order_id, ingestion_timestamp FROM {{ keyed_items }}
    UNION ALL
    SELECT 'payments', order_id, ingestion_timestamp FROM {{ keyed_payments }}
    UNION ALL
    SELECT 'reviews', order_id, ingestion_timestamp FROM {{ keyed_reviews }}
), lags AS (
    SELECT source_name,
           CAST(c.ingestion_timestamp::DATE - o.ingestion_timestamp::DATE AS INTEGER)
               AS lag_days,
           count(*) AS row_count
    FROM children AS c
    LEFT JOIN {{ keyed_orders }} AS o USING (order_id)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(row_count) FILTER (known.lag_days <= lags.lag_days) / sum(row_count)
    FROM lags AS known
    WHERE known.source_name = lags.source_name AND known.lag_days IS NOT NULL
) AS cumulative_share
FROM lags
