-- The waits of each lane, sorted, and the figures that are read off them.
WITH paid AS (
    SELECT order_id, min(event_time) AS paid_at
    FROM raw_events
    WHERE event_type = 'PAYMENT_COMPLETED' AND status = 'SUCCESS'
    GROUP BY 1
),
lanes AS (
    SELECT carrier, shipping_method, warehouse_id,
           list_sort(list((epoch_us(event_time) - epoch_us(paid_at)) // 1000000)) AS waits
    FROM (SELECT DISTINCT ON (record_value) * FROM raw_events WHERE event_type = 'ORDER_SHIPPED')
    JOIN paid USING (order_id)
    WHERE event_time >= paid_at
    GROUP BY ALL
)
SELECT carrier, shipping_method, warehouse_id, warehouse_region, len(waits) AS shipment_count,
       waits[(len(waits) + 1) // 2] AS median_seconds, waits[(95 * len(waits) + 99) // 100] AS p95_seconds,
       len([wait FOR wait IN waits IF wait > 86400]) AS over_one_day
FROM lanes LEFT JOIN warehouses USING (warehouse_id)
