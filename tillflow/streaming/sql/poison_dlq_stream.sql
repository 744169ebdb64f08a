-- What each dead letter says, apart from its processing time.
SELECT partition_no AS source_partition, record_offset AS source_offset, customer_id AS record_key,
       'events-dlq' AS topic, event_type, customer_id, date_trunc('millisecond', event_time) AS event_time
FROM raw_events
WHERE event_type = 'POISON_RECORD_CREATED'
