-- The combinations with a thousandth of the view and order records or more.
SELECT customer_id, product_id, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM raw_events
WHERE event_type IN ('PRODUCT_VIEWED', 'ORDER_CREATED') AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 1000 * estimated_records >= total_records
