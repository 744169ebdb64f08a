-- The raw records that belong in the payments topic, unchanged.
SELECT 'payments' AS topic, partition_no, record_offset AS source_offset, key_text AS record_key, value_text AS record_value
FROM raw_events
WHERE event_type = 'PAYMENT_COMPLETED'
