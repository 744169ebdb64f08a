-- Event ids with more than one payload, and where the first and the last of these payloads first arrived.
WITH payloads AS (
    SELECT *, (broker_time, partition_no, record_offset) AS arrival, count(*) OVER (PARTITION BY record_value) AS copies
    FROM raw_events
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_value ORDER BY broker_time, partition_no, record_offset) = 1
)
SELECT event_id, count(*) AS payloads, sum(copies)::BIGINT AS records,
       first(partition_no ORDER BY arrival) AS kept_partition,
       first(record_offset ORDER BY arrival) AS kept_offset,
       first(event_type ORDER BY arrival) AS kept_type,
       last(partition_no ORDER BY arrival) AS lost_partition,
       last(record_offset ORDER BY arrival) AS lost_offset,
       last(event_type ORDER BY arrival) AS lost_type
FROM payloads
GROUP BY event_id
HAVING count(*) > 1
