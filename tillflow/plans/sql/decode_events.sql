-- The decoded records, apart from their processing time.
SELECT topic, partition_no, record_offset, broker_time, event_type, customer_id, product_id, event_time FROM raw_events
