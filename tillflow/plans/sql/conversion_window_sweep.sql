-- Pairs, converted views and attributed orders per window length.
WITH usable AS (FROM raw_events WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
pairs AS (
    SELECT [v.partition_no, v.record_offset] AS view_position, [o.partition_no, o.record_offset] AS order_position,
           epoch_us(o.event_time) - epoch_us(v.event_time) AS micros
    FROM usable v JOIN usable o USING (customer_id, product_id)
    WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED' AND micros BETWEEN 0 AND 300000000
)
SELECT window_seconds,
       (SELECT count(*) FROM usable WHERE event_type = 'PRODUCT_VIEWED') AS view_count,
       (SELECT count(*) FROM usable WHERE event_type = 'ORDER_CREATED') AS order_count,
       count(micros) AS pairs, count(DISTINCT view_position) AS converted_views,
       count(DISTINCT order_position) AS attributed_orders
FROM (VALUES (5), (10), (20), (30), (60), (300)) AS windows (window_seconds)
LEFT JOIN pairs ON micros <= window_seconds * 1000000
GROUP BY 1
