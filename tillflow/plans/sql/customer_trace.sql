-- Where the records of one customer lie.
SELECT topic, partition_no, count(*) AS records, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       string_agg(partition_no || '_' || record_offset, ',' ORDER BY record_offset) AS labels
FROM (FROM raw_events UNION ALL BY NAME FROM downstream_events)
WHERE regexp_full_match(upper(customer_id), '\s*CUST-0012\s*')
GROUP BY ALL
