-- Poison and unreadable records per ten minutes of arrival.
SELECT time_bucket(INTERVAL 10 MINUTE, broker_time) AS window_start, count(*) AS records,
       count(*) FILTER (event_type = 'POISON_RECORD_CREATED') AS poison_records,
       count(*) FILTER (NOT readable) AS unreadable_records,
       (poison_records + unreadable_records) / records AS bad_share,
       poison_records + unreadable_records >= 3 AND 5 * (poison_records + unreadable_records) > records AS alert
FROM raw_events
GROUP BY 1
