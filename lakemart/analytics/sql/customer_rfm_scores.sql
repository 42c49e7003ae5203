-- Each person's scores, from the number of persons who are strictly worse.
SELECT * EXCLUDE (spend, persons),
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // persons AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // persons AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // persons AS INTEGER) AS spend_score
FROM (SELECT *, count(*) OVER () AS persons FROM {{ buyer_totals }})
