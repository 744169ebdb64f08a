-- The lag of each group in each partition of its topics.
WITH positions AS (
    SELECT group_id, topic, partition_no, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS committed_offset
    FROM group_commits
    GROUP BY ALL
),
readable_records AS (
    FROM (FROM raw_events UNION ALL BY NAME FROM downstream_events)
    JOIN (SELECT DISTINCT group_id, topic FROM group_commits) USING (topic)
)
SELECT group_id, topic, partition_no, committed_offset, max(record_offset) + 1 AS end_offset,
       greatest(end_offset - coalesce(committed_offset, min(record_offset)), 0) AS offset_lag,
       count(*) FILTER (record_offset >= coalesce(committed_offset, record_offset)) AS unread_records,
       min(broker_time) FILTER (record_offset >= coalesce(committed_offset, record_offset)) AS oldest_unread_time
FROM readable_records FULL JOIN positions USING (group_id, topic, partition_no)
GROUP BY 1, 2, 3, 4
