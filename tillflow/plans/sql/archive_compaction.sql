-- What the archive holds for each date of arrival. All dates but the latest are compacted.
SELECT broker_time::DATE AS arrival_date,
       broker_time::DATE < (SELECT max(broker_time::DATE) FROM raw_events) AS compacted,
       count(*) AS records,
       coalesce(sum(octet_length(record_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM raw_events
GROUP BY broker_time::DATE
