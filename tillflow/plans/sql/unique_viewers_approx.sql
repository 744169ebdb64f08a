-- The true distinct viewers per day and category, and over the trailing week.
WITH views AS (
    SELECT event_time::DATE AS view_date, category, customer_id
    FROM raw_events LEFT JOIN products USING (product_id)
    WHERE event_type = 'PRODUCT_VIEWED' AND customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT view_date, category, count(*) AS view_records, count(DISTINCT customer_id) AS daily_viewers,
       (SELECT count(DISTINCT w.customer_id) FROM views w
        WHERE w.category IS NOT DISTINCT FROM d.category AND d.view_date - w.view_date BETWEEN 0 AND 6) AS weekly_viewers
FROM views d
GROUP BY 1, 2
