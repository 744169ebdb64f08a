-- Openings, closings and open orders per hour.
WITH spans AS (
    SELECT min(event_time) FILTER (event_type = 'ORDER_CREATED') AS opened_at,
           min(event_time) FILTER (event_type = 'ORDER_SHIPPED') AS shipped_at
    FROM raw_events
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING opened_at IS NOT NULL
),
moves AS (
    SELECT opened_at AS moved_at, 1 AS step FROM spans
    UNION ALL
    SELECT greatest(opened_at, shipped_at), -1 FROM spans WHERE shipped_at IS NOT NULL
)
SELECT date_trunc('hour', moved_at) AS hour_start, count(*) FILTER (step = 1) AS opened_orders,
       count(*) FILTER (step = -1) AS closed_orders, (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM moves
GROUP BY 1
