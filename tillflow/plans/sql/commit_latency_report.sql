-- The wait of each record for the earliest commit past it, summed up per day.
WITH waits AS (
    SELECT g.group_id, r.topic, r.broker_time,
           (SELECT epoch_us(min(c.committed_at)) FROM group_commits c
            WHERE c.group_id = g.group_id AND c.topic = r.topic AND c.partition_no = r.partition_no
              AND c.next_offset > r.record_offset) - epoch_us(r.broker_time) AS micros
    FROM (FROM raw_events UNION ALL BY NAME FROM downstream_events) r
    JOIN (SELECT DISTINCT group_id, topic FROM group_commits) g USING (topic)
)
SELECT group_id, topic, broker_time::DATE AS arrival_date, count(*) AS records, count(wait_ms) AS done_records,
       avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM (SELECT *, CASE WHEN micros < 0 THEN 0 ELSE micros // 1000 END AS wait_ms FROM waits)
GROUP BY ALL
