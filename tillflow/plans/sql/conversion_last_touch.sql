-- Each order with the latest view of the 30 seconds before it.
SELECT o.partition_no, o.record_offset, o.order_id, o.customer_id, o.product_id, o.event_time AS order_time,
       count(v.record_offset) OVER one_order AS candidate_views,
       v.event_id AS view_event_id, v.event_time AS view_time, v.session_id, v.device, v.page
FROM raw_events o
LEFT JOIN (FROM raw_events WHERE event_type = 'PRODUCT_VIEWED') v
       ON v.customer_id = o.customer_id AND v.product_id = o.product_id
      AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
WHERE o.event_type = 'ORDER_CREATED'
WINDOW one_order AS (PARTITION BY o.partition_no, o.record_offset)
QUALIFY row_number() OVER (one_order ORDER BY v.event_time DESC, v.partition_no, v.record_offset) = 1
