-- Timely views without a timely order in the next 30 seconds.
SELECT partition_no, record_offset, customer_id, product_id, session_id, device, event_time
FROM raw_events v
WHERE is_timely AND event_type = 'PRODUCT_VIEWED' AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (
      FROM raw_events o
      WHERE o.is_timely AND o.event_type = 'ORDER_CREATED'
        AND o.customer_id = v.customer_id AND o.product_id = v.product_id
        AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND)
