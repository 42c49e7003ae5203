-- The days on which orders were placed, with their calendar parts.
SELECT "date",
       CAST(year("date") AS INTEGER) AS "year",
       CAST(month("date") AS INTEGER) AS "month",
       CAST(day("date") AS INTEGER) AS "day",
       CAST(week("date") AS INTEGER) AS "week",
       CAST(isodow("date") - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT order_purchase_date AS "date" FROM {{ conform_orders }})
WHERE "date" IS NOT NULL
ORDER BY "date"
