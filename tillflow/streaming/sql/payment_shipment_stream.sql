-- Timely payments paired with the timely shipments of the next 24 hours.
SELECT p.partition_no AS payment_partition, p.record_offset AS payment_offset,
       s.partition_no AS shipment_partition, s.record_offset AS shipment_offset,
       order_id, p.payment_id, p.status, p.event_time AS payment_time,
       s.shipment_id, s.event_time AS shipment_time, s.carrier, s.warehouse_id, s.shipping_method
FROM raw_events p JOIN raw_events s USING (order_id)
WHERE p.is_timely AND p.event_type = 'PAYMENT_COMPLETED' AND s.is_timely AND s.event_type = 'ORDER_SHIPPED'
  AND s.event_time BETWEEN p.event_time AND p.event_time + INTERVAL 24 HOUR
