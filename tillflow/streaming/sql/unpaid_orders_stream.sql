-- Distinct timely orders without a successful payment in the next 15 minutes.
WITH timely AS (SELECT DISTINCT ON (record_value) * FROM raw_events WHERE is_timely)
SELECT event_id, order_id, customer_id, amount, currency,
       event_time AS order_time, event_time + INTERVAL 15 MINUTE AS due_time
FROM timely o
WHERE event_type = 'ORDER_CREATED' AND order_id IS NOT NULL
  AND NOT EXISTS (
      FROM timely p
      WHERE p.event_type = 'PAYMENT_COMPLETED' AND p.status = 'SUCCESS' AND p.order_id = o.order_id
        AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 15 MINUTE)
