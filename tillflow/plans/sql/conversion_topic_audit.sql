-- Conversions that are stored more or less often than the views and orders topics imply.
WITH claims AS (
    SELECT customer_id, product_id, o.event_time, true AS is_pair
    FROM downstream_events v JOIN downstream_events o USING (customer_id, product_id)
    WHERE v.topic = 'views' AND o.topic = 'orders'
      AND o.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 30 SECOND
    UNION ALL
    SELECT customer_id, product_id, event_time, false FROM downstream_events WHERE topic = 'conversions'
)
SELECT customer_id, product_id, date_trunc('millisecond', event_time) AS event_time,
       count(*) FILTER (is_pair) AS expected, count(*) FILTER (NOT is_pair) AS stored,
       CASE WHEN stored < expected THEN 'LOST' WHEN expected = 0 THEN 'UNFOUNDED' ELSE 'DOUBLED' END AS finding
FROM claims
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2, 3
HAVING stored <> expected
