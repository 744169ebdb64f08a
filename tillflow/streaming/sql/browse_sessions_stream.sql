-- Visits: a customer's distinct timely views and orders, cut at every gap of more than 30 minutes.
WITH touches AS (
    SELECT DISTINCT record_value, event_type, customer_id, product_id, event_time
    FROM raw_events
    WHERE is_timely AND event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND customer_id IS NOT NULL
),
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM touches
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit FROM gaps
)
SELECT customer_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
       count(*) FILTER (event_type = 'PRODUCT_VIEWED') AS view_count,
       count(*) FILTER (event_type = 'ORDER_CREATED') AS order_count,
       count(DISTINCT product_id) AS distinct_products
FROM numbered
GROUP BY customer_id, visit
