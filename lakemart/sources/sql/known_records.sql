-- The archived records of the ten sources.
SELECT *
FROM csv_records
WHERE source_name IN (
    'orders', 'customers', 'products', 'sellers', 'marketing',
    'geolocation', 'items', 'payments', 'reviews', 'categories'
)
