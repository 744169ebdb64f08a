-- The smallest id spreads along shared sessions until no customer can lower its label.
WITH RECURSIVE members AS (
    SELECT DISTINCT customer_id, session_id FROM raw_events WHERE event_type = 'PRODUCT_VIEWED' AND customer_id <> ''
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
    FROM members a JOIN members b USING (session_id)
    WHERE session_id <> ''
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM members
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY 1
