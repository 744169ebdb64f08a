-- Each order with the last change of its product at or before its time.
SELECT partition_no, record_offset, order_id, o.product_id, event_time,
       CASE WHEN is_delete THEN 'DELETED' WHEN NOT is_delete THEN 'CHANGED'
            WHEN p.product_id IS NOT NULL THEN 'INITIAL' ELSE 'UNKNOWN' END AS basis,
       change_no,
       CASE basis WHEN 'CHANGED' THEN c.category WHEN 'INITIAL' THEN p.category END AS category,
       CASE basis WHEN 'CHANGED' THEN c.list_price WHEN 'INITIAL' THEN p.list_price END AS list_price
FROM raw_events o
LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN product_changes c ON c.product_id = o.product_id AND epoch_us(c.changed_at) <= epoch_us(o.event_time)
WHERE event_type = 'ORDER_CREATED' AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_no, record_offset ORDER BY changed_at DESC, change_no DESC) = 1
