-- The records that are shown: all orders, and the views and dead letters after the last one from before the start.
SELECT topic, partition_no, record_offset,
       CASE topic WHEN 'events-dlq' THEN partition_no || '_' || record_offset
                  ELSE 'partition=' || partition_no || ' offset=' || record_offset END AS heading,
       readable
FROM downstream_events
WHERE topic IN ('orders', 'views', 'events-dlq')
QUALIFY topic = 'orders' OR coalesce(
    record_offset > max(record_offset) FILTER (broker_time < TIMESTAMP '2026-02-27') OVER (PARTITION BY topic, partition_no),
    true
)
