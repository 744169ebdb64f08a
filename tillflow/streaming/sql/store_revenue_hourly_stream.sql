-- Distinct timely orders per hour, store and currency.
SELECT date_trunc('hour', event_time) AS hour_start, store_id, currency, store_region, count(*) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT DISTINCT ON (record_value) * FROM raw_events WHERE is_timely AND event_type = 'ORDER_CREATED')
LEFT JOIN stores USING (store_id)
GROUP BY ALL
