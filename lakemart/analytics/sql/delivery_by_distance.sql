-- Delivered items in bands of the distance from seller to customer.
WITH positions AS {{ zip_locations }},
shipped AS (
    SELECT {{ haversine_km }} AS distance, freight_value, delivery_days, is_late
    FROM {{ keyed_items }}
    JOIN {{ measured_orders }} USING (order_id)
    LEFT JOIN {{ keyed_customers }} USING (customer_id)
    LEFT JOIN {{ keyed_sellers }} USING (seller_id)
    LEFT JOIN positions AS a ON a.zip_prefix = seller_zip_code_prefix
    LEFT JOIN positions AS b ON b.zip_prefix = customer_zip_code_prefix
    WHERE delivery_days IS NOT NULL
)
SELECT CAST(floor(distance / 250) * 250 AS INTEGER) AS band_km, count(*) AS units,
       avg(distance) AS avg_distance_km, avg(freight_value) AS avg_freight,
       avg(delivery_days) AS avg_delivery_days, avg(CAST(is_late AS INTEGER)) AS late_rate
FROM shipped
GROUP BY band_km
