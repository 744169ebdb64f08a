-- The final stage of each order.
WITH steps AS (
    FROM raw_events
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
      AND (event_type IN ('ORDER_CREATED', 'ORDER_SHIPPED') OR event_type = 'PAYMENT_COMPLETED' AND status = 'SUCCESS')
),
times AS (
    SELECT order_id,
           min(event_time) FILTER (event_type = 'ORDER_CREATED') AS ordered_at,
           min(event_time) FILTER (event_type = 'PAYMENT_COMPLETED') AS paid_at,
           min(event_time) FILTER (event_type = 'ORDER_SHIPPED') AS shipped_at
    FROM steps
    GROUP BY 1
),
first_orders AS (
    FROM steps
    WHERE event_type = 'ORDER_CREATED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, partition_no, record_offset) = 1
)
SELECT order_id,
       CASE WHEN shipped_at IS NOT NULL THEN 'SHIPPED' WHEN paid_at IS NOT NULL THEN 'PAID' ELSE 'CREATED' END AS stage,
       ordered_at, paid_at, shipped_at, customer_id, amount, currency
FROM times LEFT JOIN first_orders USING (order_id)
