-- Average order value in a lake that holds nothing but the waiting files.
WITH bronze_orders AS {{ ingested_orders }},
     bronze_items AS {{ ingested_items }}
SELECT * FROM {{ aov_by_day }}
