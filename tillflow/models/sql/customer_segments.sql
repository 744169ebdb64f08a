-- The measures by which customers are clustered.
SELECT customer_id,
       count(DISTINCT record_value) FILTER (event_type = 'PRODUCT_VIEWED') AS view_count,
       count(DISTINCT record_value) FILTER (event_type = 'ORDER_CREATED') AS order_count,
       count(DISTINCT event_time::DATE) AS active_days
FROM raw_events
WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
