-- The four typed tables, stacked.
SELECT partition_no, record_offset, 'views' AS table_name, event_id, event_time, customer_id, product_id,
       session_id, device, page
FROM raw_events WHERE event_type = 'PRODUCT_VIEWED'
UNION ALL BY NAME
SELECT partition_no, record_offset, 'orders' AS table_name, event_id, event_time, customer_id, product_id,
       order_id, quantity, amount, currency, store_id
FROM raw_events WHERE event_type = 'ORDER_CREATED'
UNION ALL BY NAME
SELECT partition_no, record_offset, 'payments' AS table_name, event_id, event_time, customer_id, product_id,
       payment_id, order_id, amount, currency, payment_method, status
FROM raw_events WHERE event_type = 'PAYMENT_COMPLETED'
UNION ALL BY NAME
SELECT partition_no, record_offset, 'shipments' AS table_name, event_id, event_time, customer_id, product_id,
       shipment_id, order_id, carrier, warehouse_id, shipping_method
FROM raw_events WHERE event_type = 'ORDER_SHIPPED'
