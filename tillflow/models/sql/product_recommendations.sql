-- Which customer touched which product, in training and afterwards.
SELECT DISTINCT customer_id, product_id, broker_time < TIMESTAMP '2026-03-13' AS is_training
FROM raw_events
WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND customer_id IS NOT NULL AND product_id IS NOT NULL
