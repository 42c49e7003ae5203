-- Keyed items with price plus freight, as an amount and in cents; 0 if either is null.
SELECT *,
       coalesce(price + freight_value, 0) AS item_total,
       CAST(coalesce(
           round(CAST(CAST(price AS VARCHAR) AS DECIMAL(34, 16)) * 100)
               + round(CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(34, 16)) * 100),
           0
       ) AS BIGINT) AS item_cents
FROM {{ keyed_items }}
