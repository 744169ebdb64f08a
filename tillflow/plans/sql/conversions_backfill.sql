-- Every pair of a view and an order of the next 30 seconds.
SELECT v.partition_no AS view_partition, v.record_offset AS view_offset,
       o.partition_no AS order_partition, o.record_offset AS order_offset,
       customer_id, product_id, o.event_time, v.event_time AS view_time
FROM raw_events v JOIN raw_events o USING (customer_id, product_id)
WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED'
  AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
