-- The records per key of the four routes and the dead letters. For conversions, see conversions_stream.sql.
SELECT CASE event_type
           WHEN 'ORDER_CREATED' THEN 'orders'
           WHEN 'PAYMENT_COMPLETED' THEN 'payments'
           WHEN 'ORDER_SHIPPED' THEN 'shipments'
           WHEN 'PRODUCT_VIEWED' THEN 'views'
           ELSE 'events-dlq'
       END AS topic,
       CASE WHEN event_type = 'POISON_RECORD_CREATED' THEN customer_id ELSE key_text END AS record_key,
       count(*) AS records
FROM raw_events
WHERE event_type IN ('ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED', 'PRODUCT_VIEWED', 'POISON_RECORD_CREATED')
GROUP BY 1, 2
