-- Resends of readable payloads, by whether they come within each horizon of the first arrival.
WITH resends AS (
    SELECT epoch_us(broker_time) - epoch_us(min(broker_time) OVER copies) AS delay
    FROM raw_events
    WHERE readable
    WINDOW copies AS (PARTITION BY record_value ORDER BY broker_time)
    QUALIFY row_number() OVER copies > 1
)
SELECT horizon_seconds,
       (SELECT count(*) FROM resends) AS resends,
       (SELECT count(*) FROM resends WHERE delay <= 1000000::BIGINT * horizon_seconds) AS caught_resends,
       (SELECT count(*) FROM resends WHERE delay > 1000000::BIGINT * horizon_seconds) AS missed_resends
FROM (VALUES (60), (3600), (21600), (86400), (604800)) AS horizons (horizon_seconds)
