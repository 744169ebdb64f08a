-- Each product's distinct views, and those that reached each later step.
WITH dated AS (FROM raw_events WHERE event_time IS NOT NULL),
placed AS (
    SELECT *,
           order_id IN (SELECT order_id FROM dated WHERE event_type = 'PAYMENT_COMPLETED' AND status = 'SUCCESS') AS is_paid,
           order_id IN (SELECT order_id FROM dated WHERE event_type = 'ORDER_SHIPPED') AS is_shipped
    FROM dated
    WHERE event_type = 'ORDER_CREATED'
)
SELECT v.product_id, category, count(DISTINCT v.record_value) AS viewed,
       count(DISTINCT v.record_value) FILTER (o.event_time IS NOT NULL) AS ordered,
       count(DISTINCT v.record_value) FILTER (is_paid) AS paid,
       count(DISTINCT v.record_value) FILTER (is_paid AND is_shipped) AS shipped
FROM dated v
LEFT JOIN placed o ON o.customer_id = v.customer_id AND o.product_id = v.product_id
                  AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
LEFT JOIN products ON products.product_id = v.product_id
WHERE v.event_type = 'PRODUCT_VIEWED' AND v.product_id IS NOT NULL
GROUP BY ALL
