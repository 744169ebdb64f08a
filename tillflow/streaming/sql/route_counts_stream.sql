-- The number of raw records per destination.
SELECT CASE event_type
           WHEN 'ORDER_CREATED' THEN 'orders'
           WHEN 'PAYMENT_COMPLETED' THEN 'payments'
           WHEN 'ORDER_SHIPPED' THEN 'shipments'
           WHEN 'PRODUCT_VIEWED' THEN 'views'
           WHEN 'POISON_RECORD_CREATED' THEN 'events-dlq'
           ELSE 'unrouted'
       END AS topic,
       count(*) AS records
FROM raw_events
GROUP BY 1
