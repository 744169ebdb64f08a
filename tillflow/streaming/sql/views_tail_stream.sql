-- The records of the views topic beyond what each partition held when the reader subscribed.
WITH starts AS (
    SELECT partition_no,
           coalesce(max(record_offset) FILTER (broker_time < TIMESTAMP '2026-02-27') + 1, min(record_offset)) AS start_offset
    FROM downstream_events
    WHERE topic = 'views'
    GROUP BY 1
)
SELECT partition_no, record_offset, start_offset, customer_id, product_id, session_id, device, event_time
FROM downstream_events JOIN starts USING (partition_no)
WHERE topic = 'views' AND record_offset >= start_offset
