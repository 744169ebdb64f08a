-- Every raw record with its one destination.
SELECT partition_no, record_offset AS source_offset,
       CASE event_type
           WHEN 'ORDER_CREATED' THEN 'orders'
           WHEN 'PAYMENT_COMPLETED' THEN 'payments'
           WHEN 'ORDER_SHIPPED' THEN 'shipments'
           WHEN 'PRODUCT_VIEWED' THEN 'views'
           WHEN 'POISON_RECORD_CREATED' THEN 'events-dlq'
           ELSE 'unrouted'
       END AS topic,
       event_type, octet_length(record_value) AS value_bytes
FROM raw_events
