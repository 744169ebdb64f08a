-- The pairs per conversion, whether the stream or the repair found them.
SELECT customer_id, product_id, o.event_time, count(*) AS pairs
FROM raw_events v JOIN raw_events o USING (customer_id, product_id)
WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED'
  AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
GROUP BY ALL
