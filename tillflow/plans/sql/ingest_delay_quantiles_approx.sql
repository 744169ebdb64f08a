-- All delays of each day and type in rising order, from which the quantiles are picked.
SELECT broker_time::DATE AS arrival_date, event_type,
       list_sort(list(epoch_us(broker_time) - epoch_us(event_time))) AS delays
FROM raw_events
WHERE event_time IS NOT NULL
GROUP BY ALL
