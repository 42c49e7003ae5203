-- Per customer zip prefix, the sellers within 50 km and the distance to the nearest.
WITH positions AS {{ zip_locations }},
areas AS (
    SELECT zip_prefix, lat, lng, count(*) AS customers
    FROM {{ keyed_customers }}
    JOIN positions ON zip_prefix = customer_zip_code_prefix
    GROUP BY ALL
), located_sellers AS (
    SELECT lat, lng FROM {{ keyed_sellers }} JOIN positions ON zip_prefix = seller_zip_code_prefix
), distances AS (
    SELECT zip_prefix, customers, {{ haversine_km }} AS distance
    FROM areas AS a
    LEFT JOIN located_sellers AS b ON true
)
SELECT zip_prefix, customers, count(*) FILTER (distance <= 50) AS sellers_in_reach,
       min(distance) AS nearest_seller_km
FROM distances
GROUP BY zip_prefix, customers
