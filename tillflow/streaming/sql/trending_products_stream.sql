-- The five products with the most distinct timely views in each sliding hour.
WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * quarters) AS window_start,
           product_id, count(DISTINCT record_value) AS view_count
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM raw_events)
    WHERE is_timely AND event_type = 'PRODUCT_VIEWED' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id))::INT AS product_rank,
       product_id, view_count, title
FROM counts LEFT JOIN products USING (product_id)
QUALIFY product_rank <= 5
