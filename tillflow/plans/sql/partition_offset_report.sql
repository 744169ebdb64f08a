-- The offset range of every partition.
SELECT topic, partition_no, min(record_offset) AS oldest_offset, max(record_offset) + 1 AS next_offset,
       next_offset - oldest_offset AS total_messages, count(*) AS stored_records
FROM (FROM event_records UNION ALL BY NAME FROM downstream_records)
GROUP BY 1, 2
