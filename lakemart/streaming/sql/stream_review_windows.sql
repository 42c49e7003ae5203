-- Reviews and their scores in the seven days from each midnight.
SELECT CAST(review_answer_timestamp AS DATE) - CAST(age AS INTEGER) AS window_start,
       count(*) AS reviews,
       avg(review_score) AS avg_review_score,
       count(*) FILTER (review_score <= 2) AS low_reviews
FROM (SELECT *, unnest(range(7)) AS age FROM {{ keyed_reviews }})
WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY window_start
