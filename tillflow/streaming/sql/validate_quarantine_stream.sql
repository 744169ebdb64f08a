-- The bad records, each with the first rule that it breaks.
SELECT partition_no, record_offset,
       CASE
           WHEN NOT readable THEN 'UNREADABLE'
           WHEN event_type = 'POISON_RECORD_CREATED' THEN 'POISON'
           WHEN coalesce(event_type, '') NOT IN ('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')
               THEN 'UNKNOWN_TYPE'
           WHEN event_time IS NULL THEN 'BAD_TIME'
           WHEN coalesce(event_id, '') = '' OR coalesce(customer_id, '') = '' THEN 'MISSING_ID'
           WHEN event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND coalesce(product_id, '') = '' THEN 'MISSING_ID'
           WHEN event_type <> 'PRODUCT_VIEWED' AND coalesce(order_id, '') = '' THEN 'MISSING_ID'
           WHEN event_type IN ('ORDER_CREATED', 'PAYMENT_COMPLETED') AND amount IS NULL THEN 'BAD_NUMBER'
           WHEN event_type = 'ORDER_CREATED' AND quantity IS NULL THEN 'BAD_NUMBER'
       END AS reason,
       event_type, hex(record_value) AS value_hex
FROM raw_events
WHERE reason IS NOT NULL
