-- What each group receives from each partition: all of it.
SELECT group_id, partition_no, topic, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS next_offset
FROM downstream_records
JOIN (VALUES ('CG-A', 'orders'), ('CG-B', 'orders'), ('CG-C', 'payments'), ('CG-D', 'payments'),
             ('CG-E', 'shipments'), ('CG-F', 'shipments')) AS readers (group_id, topic) USING (topic)
GROUP BY ALL
