-- The bad records with their fields after mending, and the first rule that each breaks before and after.
WITH judged AS (
    SELECT *,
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
           END AS reason
    FROM raw_events
),
buyers AS (
    SELECT order_id, first(customer_id ORDER BY broker_time, partition_no, record_offset) AS buyer
    FROM judged
    WHERE reason IS NULL AND event_type = 'ORDER_CREATED'
    GROUP BY order_id
),
mended AS (
    SELECT * FROM judged WHERE reason IN ('UNREADABLE', 'POISON')
    UNION ALL
    SELECT judged.* REPLACE (
               translate(trim(event_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS event_type,
               coalesce(event_time, broker_time) AS event_time,
               coalesce(nullif(customer_id, ''), buyer, customer_id) AS customer_id)
    FROM judged LEFT JOIN buyers USING (order_id)
    WHERE reason NOT IN ('UNREADABLE', 'POISON')
)
SELECT partition_no, record_offset, reason,
       CASE
           WHEN NOT readable THEN 'UNREADABLE'
           WHEN event_type = 'POISON_RECORD_CREATED' THEN 'POISON'
           WHEN coalesce(event_type, '') NOT IN ('PRODUCT_VIEWED', 'ORDER_CREATED', 'PAYMENT_COMPLETED', 'ORDER_SHIPPED')
               THEN 'UNKNOWN_TYPE'
           WHEN coalesce(event_id, '') = '' OR coalesce(customer_id, '') = '' THEN 'MISSING_ID'
           WHEN event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND coalesce(product_id, '') = '' THEN 'MISSING_ID'
           WHEN event_type <> 'PRODUCT_VIEWED' AND coalesce(order_id, '') = '' THEN 'MISSING_ID'
           WHEN event_type IN ('ORDER_CREATED', 'PAYMENT_COMPLETED') AND amount IS NULL THEN 'BAD_NUMBER'
           WHEN event_type = 'ORDER_CREATED' AND quantity IS NULL THEN 'BAD_NUMBER'
       END AS remaining_reason,
       event_id, event_type, event_time, customer_id
FROM mended
