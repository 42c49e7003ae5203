-- Every geolocation row with its text stripped and its values parsed.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(geolocation_zip_code_prefix, {{ padding_pattern }}, '', 'g')
            AS geolocation_zip_code_prefix,
        regexp_replace(geolocation_lat, {{ padding_pattern }}, '', 'g') AS geolocation_lat,
        regexp_replace(geolocation_lng, {{ padding_pattern }}, '', 'g') AS geolocation_lng,
        regexp_replace(geolocation_city, {{ padding_pattern }}, '', 'g') AS geolocation_city,
        regexp_replace(geolocation_state, {{ padding_pattern }}, '', 'g') AS geolocation_state
    )
    FROM bronze_geolocation
)
SELECT * REPLACE (
    TRY_CAST(regexp_extract(geolocation_lat, {{ number_pattern }}) AS DOUBLE) AS geolocation_lat,
    TRY_CAST(regexp_extract(geolocation_lng, {{ number_pattern }}) AS DOUBLE) AS geolocation_lng
)
FROM stripped
