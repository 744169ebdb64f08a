-- Timely orders paired with the timely payments of the next 15 minutes.
SELECT o.partition_no AS order_partition, o.record_offset AS order_offset,
       p.partition_no AS payment_partition, p.record_offset AS payment_offset,
       order_id, o.customer_id, o.event_time AS order_time, o.amount AS order_amount,
       p.payment_id, p.event_time AS payment_time, p.amount AS payment_amount, p.payment_method, p.status
FROM raw_events o JOIN raw_events p USING (order_id)
WHERE o.is_timely AND o.event_type = 'ORDER_CREATED' AND p.is_timely AND p.event_type = 'PAYMENT_COMPLETED'
  AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 15 MINUTE
