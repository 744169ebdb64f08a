-- The rules that each order breaks.
WITH times AS (
    SELECT order_id, count(DISTINCT customer_id) AS customers,
           min(event_time) FILTER (event_type = 'ORDER_CREATED') AS ordered_at,
           min(event_time) FILTER (event_type = 'PAYMENT_COMPLETED') AS paid_at,
           min(event_time) FILTER (event_type = 'ORDER_SHIPPED') AS shipped_at
    FROM raw_events
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
      AND (event_type IN ('ORDER_CREATED', 'ORDER_SHIPPED') OR event_type = 'PAYMENT_COMPLETED' AND status = 'SUCCESS')
    GROUP BY 1
)
SELECT order_id, anomaly, ordered_at, paid_at, shipped_at
FROM (
    SELECT *, 'NO_ORDER' AS anomaly FROM times WHERE ordered_at IS NULL
    UNION ALL SELECT *, 'SHIPPED_UNPAID' FROM times WHERE shipped_at IS NOT NULL AND paid_at IS NULL
    UNION ALL SELECT *, 'PAID_BEFORE_ORDER' FROM times WHERE paid_at < ordered_at
    UNION ALL SELECT *, 'SHIPPED_BEFORE_PAID' FROM times WHERE shipped_at < paid_at
    UNION ALL SELECT *, 'CUSTOMER_CONFLICT' FROM times WHERE customers > 1
)
