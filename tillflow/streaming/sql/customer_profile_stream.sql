-- The final profile of each customer.
SELECT customer_id,
       count(DISTINCT record_value) FILTER (event_type = 'PRODUCT_VIEWED') AS view_count,
       count(DISTINCT record_value) FILTER (event_type = 'ORDER_CREATED') AS order_count,
       count(DISTINCT record_value) FILTER (event_type = 'PAYMENT_COMPLETED') AS payment_count,
       count(DISTINCT record_value) FILTER (event_type = 'ORDER_SHIPPED') AS shipment_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       first(product_id ORDER BY event_time DESC, product_id DESC)
           FILTER (event_type = 'PRODUCT_VIEWED' AND product_id IS NOT NULL) AS last_viewed_product
FROM raw_events
WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')
  AND customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
