-- What became of the source record of each dead letter.
WITH pointers AS (
    SELECT partition_no, record_offset FROM raw_events WHERE event_type = 'POISON_RECORD_CREATED'
    UNION ALL
    SELECT try_cast(payload ->> 'partition' AS BIGINT), try_cast(payload ->> 'offset' AS BIGINT)
    FROM downstream_events
    WHERE topic = 'events-dlq'
      AND regexp_full_match(payload ->> 'partition', '-?\d+') AND regexp_full_match(payload ->> 'offset', '-?\d+')
),
counted AS (SELECT *, count(*) AS letters FROM pointers WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
oldest AS (SELECT partition_no, min(record_offset) AS oldest_offset FROM event_records GROUP BY 1)
SELECT partition_no AS source_partition, record_offset AS source_offset, letters,
       CASE WHEN broker_time IS NOT NULL THEN 'FOUND' WHEN record_offset < oldest_offset THEN 'EXPIRED' ELSE 'MISSING' END
           AS outcome,
       broker_time, event_id, value_text AS record_value
FROM counted LEFT JOIN oldest USING (partition_no) LEFT JOIN raw_events USING (partition_no, record_offset)
