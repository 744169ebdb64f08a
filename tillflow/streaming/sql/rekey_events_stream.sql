-- The customer that the new key of each raw record names: its payload's, else its old key's.
SELECT partition_no AS source_partition, record_offset AS source_offset,
       coalesce(customer_id, key_customer) AS key_customer, octet_length(record_value) AS value_bytes
FROM raw_events
