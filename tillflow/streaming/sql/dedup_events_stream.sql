-- The first arrival of each event id, and every readable record without one.
SELECT partition_no, record_offset, broker_time, event_id, event_type, customer_id, event_time
FROM raw_events
WHERE readable
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_no, record_offset) = 1
