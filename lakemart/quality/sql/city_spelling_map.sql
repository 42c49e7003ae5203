-- Each spelling of a city with the commonest one that is equal but for case and accents.
WITH places (state, city) AS (
    SELECT geolocation_state, geolocation_city FROM {{ typed_geolocation }}
    UNION ALL
    SELECT customer_state, customer_city FROM {{ typed_customers }}
    UNION ALL
    SELECT seller_state, seller_city FROM {{ typed_sellers }}
)
SELECT state, city, count(*) AS occurrences,
       first_value(city) OVER (
           PARTITION BY state, lower(strip_accents(city)) ORDER BY count(*) DESC, city
       ) AS standard_city
FROM places
WHERE state <> '' AND city <> ''
GROUP BY state, city
