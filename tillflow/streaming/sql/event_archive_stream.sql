-- Every raw record with its header fields and the checksums of its bytes.
SELECT partition_no, record_offset, broker_time, broker_time::DATE AS arrival_date,
       event_type, customer_id, product_id, event_time,
       sha256(record_key) AS key_sha256, sha256(record_value) AS value_sha256
FROM raw_events
