-- Each person id with the smallest id it can reach through shared accounts.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, customer_unique_id
    FROM {{ typed_customers }}
    WHERE customer_id <> '' AND customer_unique_id <> ''
), links AS (
    SELECT DISTINCT a.customer_unique_id AS here, b.customer_unique_id AS there
    FROM holdings AS a
    JOIN holdings AS b USING (customer_id)
), reachable (customer_unique_id, here) AS (
    SELECT here, there FROM links
    UNION
    SELECT customer_unique_id, there FROM reachable JOIN links USING (here)
), members AS (
    SELECT customer_unique_id, min(here) AS group_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_unique_id) AS group_size,
           count(DISTINCT customer_id) AS group_accounts
    FROM members
    JOIN holdings USING (customer_unique_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
