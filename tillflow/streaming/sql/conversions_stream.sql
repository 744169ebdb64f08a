-- The message of every pair of a view and an order. Those with a late record may be missing from the stream.
WITH arrivals AS (
    SELECT *,
           coalesce(max(event_time) FILTER (event_type = 'PRODUCT_VIEWED') OVER earlier >= event_time + INTERVAL 5 SECOND
                AND max(event_time) FILTER (event_type = 'ORDER_CREATED') OVER earlier >= event_time + INTERVAL 5 SECOND,
                    false) AS is_late
    FROM raw_events
    WINDOW earlier AS (ORDER BY broker_time, partition_no, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT json_object('customer_id', o.customer_id)::VARCHAR AS record_key,
       json_object('customer_id', o.customer_id, 'product_id', o.product_id,
                   'event_time', strftime(o.event_time, '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR AS record_value,
       v.is_late OR o.is_late AS has_late_record
FROM arrivals v JOIN arrivals o USING (customer_id, product_id)
WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED'
  AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
