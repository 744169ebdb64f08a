-- What each dead letter says, apart from its processing time and its indented text.
SELECT partition_no, record_offset, partition_no || '_' || record_offset AS label, readable,
       event_type, event_time, customer_id,
       try_cast(regexp_extract(payload ->> 'partition', '^-?\d+$') AS BIGINT) AS source_partition,
       try_cast(regexp_extract(payload ->> 'offset', '^-?\d+$') AS BIGINT) AS source_offset
FROM downstream_events
WHERE topic = 'events-dlq'
