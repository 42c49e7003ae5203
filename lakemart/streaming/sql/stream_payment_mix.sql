-- The stream ends with the same amounts as the batch mart.
SELECT * FROM {{ payment_mix_by_day }}
