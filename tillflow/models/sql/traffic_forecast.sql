-- The true arrivals per routed topic in each hour that had any.
SELECT routes.topic, date_trunc('hour', broker_time) AS hour_start, count(*) AS actual_records
FROM raw_events
JOIN (VALUES ('ORDER_CREATED', 'orders'), ('PAYMENT_COMPLETED', 'payments'), ('ORDER_SHIPPED', 'shipments'),
             ('PRODUCT_VIEWED', 'views')) AS routes (event_type, topic) USING (event_type)
GROUP BY ALL
