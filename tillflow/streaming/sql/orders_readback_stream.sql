-- The records of the orders topic, undecoded.
SELECT topic, partition_no, record_offset, broker_time, timestamp_type,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM downstream_events
WHERE topic = 'orders'
