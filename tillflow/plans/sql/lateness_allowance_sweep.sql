-- Late records and endangered pairs per allowance.
WITH arrivals AS (
    SELECT *, max(event_time) FILTER (event_type = 'PRODUCT_VIEWED') OVER earlier AS newest_view,
              max(event_time) FILTER (event_type = 'ORDER_CREATED') OVER earlier AS newest_order,
              CASE WHEN newest_view IS NOT NULL AND newest_order IS NOT NULL
                   THEN (epoch_us(least(newest_view, newest_order)) - epoch_us(event_time)) // 1000000 END AS behind
    FROM raw_events
    WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY broker_time, partition_no, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
matches AS (
    SELECT greatest(v.behind, o.behind) AS behind
    FROM arrivals v JOIN arrivals o USING (customer_id, product_id)
    WHERE v.event_type = 'PRODUCT_VIEWED' AND o.event_type = 'ORDER_CREATED'
      AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
)
SELECT allowance_seconds,
       (SELECT count(*) FROM arrivals) AS records,
       (SELECT count(*) FROM arrivals WHERE behind >= allowance_seconds) AS late_records,
       (SELECT count(*) FROM matches) AS pairs,
       (SELECT count(*) FROM matches WHERE behind >= allowance_seconds) AS pairs_at_risk
FROM (VALUES (5), (30), (300), (3600), (86400)) AS allowances (allowance_seconds)
