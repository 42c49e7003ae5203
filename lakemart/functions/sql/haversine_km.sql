-- The great-circle distance between the positions of two rows named a and b.
2 * 6371 * asin(sqrt(least(
    pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2),
    CASE WHEN a.lat + b.lat IS NOT NULL THEN 1 END
)))
