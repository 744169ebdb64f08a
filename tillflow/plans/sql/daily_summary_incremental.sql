-- The summary as a single load of everything gives it.
SELECT event_date, event_type, count(*) AS event_count, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (arrival_date > event_date) AS late_events
FROM (
    SELECT record_value, event_time::DATE AS event_date, event_type, customer_id, min(broker_time)::DATE AS arrival_date
    FROM raw_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
