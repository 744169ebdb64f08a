-- The routed records at or beyond each group's position.
WITH positions AS (
    SELECT group_id, topic, partition_no, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS resume_offset
    FROM group_commits
    GROUP BY ALL
)
SELECT group_id, topic, partition_no, record_offset, resume_offset, event_type, customer_id
FROM downstream_events
JOIN (SELECT DISTINCT group_id, topic FROM group_commits) USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_no)
WHERE resume_offset IS NULL OR record_offset >= resume_offset
