-- Distinct timely views and the converted ones among them, per hour and device.
WITH views AS (
    SELECT DISTINCT record_value, event_time, device,
           EXISTS (
               FROM raw_events o
               WHERE o.is_timely AND o.event_type = 'ORDER_CREATED'
                 AND o.customer_id = v.customer_id AND o.product_id = v.product_id
                 AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND) AS converted
    FROM raw_events v
    WHERE is_timely AND event_type = 'PRODUCT_VIEWED'
)
SELECT date_trunc('hour', event_time) AS hour_start, device, count(*) AS view_count,
       count(*) FILTER (converted) AS converted_views, converted_views / view_count AS conversion_rate
FROM views
GROUP BY 1, 2
