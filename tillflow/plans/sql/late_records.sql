-- Views and orders that arrive 5 seconds or more behind both an earlier view and an earlier order.
WITH arrivals AS (
    SELECT *, max(event_time) FILTER (event_type = 'PRODUCT_VIEWED') OVER earlier AS newest_view,
              max(event_time) FILTER (event_type = 'ORDER_CREATED') OVER earlier AS newest_order
    FROM raw_events
    WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED')
    WINDOW earlier AS (ORDER BY broker_time, partition_no, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT partition_no, record_offset, event_type, event_time, least(newest_view, newest_order) AS frontier_time,
       epoch_us(frontier_time) - epoch_us(event_time) AS behind_micros
FROM arrivals
WHERE newest_view IS NOT NULL AND newest_order IS NOT NULL AND behind_micros >= 5000000
