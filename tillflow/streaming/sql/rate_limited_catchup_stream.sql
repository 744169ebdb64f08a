-- The records that the batches deliver together.
SELECT partition_no, record_offset, event_type FROM raw_events
