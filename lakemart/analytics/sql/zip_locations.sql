-- The median position and the commonest city and state of each zip prefix.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat, geolocation_lng,
           geolocation_city AS city, geolocation_state AS state,
           count(geolocation_city) OVER (PARTITION BY zip_prefix, geolocation_city) AS city_votes,
           count(geolocation_state) OVER (PARTITION BY zip_prefix, geolocation_state) AS state_votes
    FROM {{ typed_geolocation }}
    WHERE geolocation_zip_code_prefix IS NOT NULL
      AND geolocation_lat BETWEEN -90 AND 90
      AND geolocation_lng BETWEEN -180 AND 180
)
SELECT zip_prefix, count(*) AS points,
       median(geolocation_lat) AS lat, median(geolocation_lng) AS lng,
       first(city ORDER BY city_votes DESC, city) AS city,
       first(state ORDER BY state_votes DESC, state) AS state
FROM points
GROUP BY zip_prefix
