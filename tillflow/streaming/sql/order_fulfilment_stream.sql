-- Every chain of a distinct timely order, successful payment and shipment.
WITH timely AS (SELECT DISTINCT ON (record_value) * FROM raw_events WHERE is_timely)
SELECT o.order_id, p.payment_id, s.shipment_id, o.customer_id, o.amount, o.currency,
       o.event_time AS order_time, p.event_time AS payment_time, s.event_time AS shipment_time,
       s.carrier, store_region, warehouse_region
FROM timely o
JOIN timely p ON p.order_id = o.order_id AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 15 MINUTE
JOIN timely s ON s.order_id = o.order_id AND s.event_time BETWEEN p.event_time AND p.event_time + INTERVAL 24 HOUR
LEFT JOIN stores ON stores.store_id = o.store_id
LEFT JOIN warehouses ON warehouses.warehouse_id = s.warehouse_id
WHERE o.event_type = 'ORDER_CREATED' AND p.event_type = 'PAYMENT_COMPLETED' AND p.status = 'SUCCESS'
  AND s.event_type = 'ORDER_SHIPPED'
