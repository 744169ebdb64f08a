-- The views to score, and whether each converted.
SELECT partition_no, record_offset,
       EXISTS (
           FROM raw_events o
           WHERE o.event_type = 'ORDER_CREATED' AND o.customer_id = v.customer_id AND o.product_id = v.product_id
             AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND) AS converted
FROM raw_events v
WHERE event_type = 'PRODUCT_VIEWED' AND event_time IS NOT NULL AND broker_time >= TIMESTAMP '2026-03-13'
