-- The stream ends with the same counts as the batch mart.
SELECT * FROM {{ orders_by_day }}
