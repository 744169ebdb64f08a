-- The raw records that belong in the views topic, unchanged.
SELECT 'views' AS topic, partition_no, record_offset AS source_offset, key_text AS record_key, value_text AS record_value
FROM raw_events
WHERE event_type = 'PRODUCT_VIEWED'
