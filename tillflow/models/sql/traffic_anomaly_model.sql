-- The records of each partition in each hour in which it received any.
SELECT topic, partition_no, date_trunc('hour', broker_time) AS window_start, count(*) AS records
FROM raw_events
GROUP BY ALL
