-- Every waiting item record, once.
SELECT * EXCLUDE (row_id) FROM {{ ingested_items }}
