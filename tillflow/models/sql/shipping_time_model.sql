-- The true wait of every shipment of a paid order, and whether the model may learn from it.
SELECT partition_no, record_offset, order_id, (epoch_us(event_time) - epoch_us(paid_at)) / 3.6e9 AS actual_hours,
       broker_time < TIMESTAMP '2026-03-13' AS is_training
FROM raw_events
JOIN (
    SELECT order_id, min(event_time) AS paid_at
    FROM raw_events
    WHERE event_type = 'PAYMENT_COMPLETED' AND status = 'SUCCESS'
    GROUP BY 1
) USING (order_id)
WHERE event_type = 'ORDER_SHIPPED' AND event_time >= paid_at
