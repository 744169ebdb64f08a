-- Neighbouring offsets that differ by more than one.
WITH offsets AS (
    SELECT topic, partition_no, record_offset, min(broker_time) AS broker_time
    FROM (FROM raw_events UNION ALL BY NAME FROM downstream_events)
    GROUP BY ALL
)
SELECT topic, partition_no, lag(record_offset) OVER rising + 1 AS gap_start, record_offset - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_offsets, lag(broker_time) OVER rising AS time_before, broker_time AS time_after
FROM offsets
WINDOW rising AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_offsets > 0
