-- Each order id's first order record against its distinct successful payments.
WITH placed AS (
    FROM raw_events
    WHERE event_type = 'ORDER_CREATED' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_time, partition_no, record_offset) = 1
),
paid AS (
    SELECT DISTINCT ON (record_value) *
    FROM raw_events
    WHERE event_type = 'PAYMENT_COMPLETED' AND status = 'SUCCESS' AND order_id IS NOT NULL
)
SELECT order_id, o.amount AS order_amount, o.currency, count(p.record_value) AS payment_count,
       coalesce(sum(p.amount), 0)::DECIMAL(22, 2) AS paid_amount,
       CASE
           WHEN count(o.record_value) = 0 THEN 'NO_ORDER'
           WHEN payment_count = 0 THEN 'UNPAID'
           WHEN count(o.amount + p.amount) FILTER (o.currency = p.currency) < payment_count THEN 'NOT_COMPARABLE'
           WHEN paid_amount < o.amount THEN 'UNDERPAID'
           WHEN paid_amount > o.amount THEN 'OVERPAID'
           ELSE 'SETTLED'
       END AS outcome
FROM placed o FULL JOIN paid p USING (order_id)
GROUP BY 1, 2, 3
