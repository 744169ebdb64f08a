-- The conversions topic as typed rows.
SELECT partition_no, record_offset, customer_id, product_id, event_time, key_customer,
       coalesce(key_customer = customer_id, false) AS key_matches
FROM downstream_events
WHERE topic = 'conversions'
