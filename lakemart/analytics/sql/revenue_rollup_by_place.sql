-- Orders, persons and revenue per zip prefix, city and state, and in total.
SELECT CASE grouping(customer_state, customer_city, customer_zip_code_prefix)
           WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
       END AS level,
       customer_state, customer_city, customer_zip_code_prefix,
       count(*) AS orders, count(DISTINCT customer_unique_id) AS persons,
       sum(amount) AS revenue, avg(amount) AS aov
FROM {{ customer_orders }}
GROUP BY ROLLUP (customer_state, customer_city, customer_zip_code_prefix)
HAVING count(*) > 0
