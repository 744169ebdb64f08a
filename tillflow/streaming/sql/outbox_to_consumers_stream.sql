-- Each distinct order, payment and shipment of the outbox, once for both groups of its topic.
SELECT group_id, topic, event_id, make_timestamp(epoch_us(event_time)) AS event_time, order_id, customer_id, outbox_no
FROM (SELECT DISTINCT * FROM outbox_events)
JOIN (VALUES ('CG-A', 'orders', 'ORDER_CREATED'), ('CG-B', 'orders', 'ORDER_CREATED'),
             ('CG-C', 'payments', 'PAYMENT_COMPLETED'), ('CG-D', 'payments', 'PAYMENT_COMPLETED'),
             ('CG-E', 'shipments', 'ORDER_SHIPPED'), ('CG-F', 'shipments', 'ORDER_SHIPPED')
     ) AS subscriptions(group_id, topic, event_type) USING (event_type)
