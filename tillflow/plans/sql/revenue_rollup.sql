-- Distinct orders per currency at four grains.
SELECT grain, currency,
       CASE WHEN grain IN ('DETAIL', 'REGION') THEN store_region END AS store_region,
       CASE WHEN grain IN ('DETAIL', 'CATEGORY') THEN category END AS category,
       count(*) AS order_count, count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT *, unnest(['DETAIL', 'REGION', 'CATEGORY', 'TOTAL']) AS grain
    FROM (SELECT DISTINCT ON (record_value) * FROM raw_events WHERE event_type = 'ORDER_CREATED')
    LEFT JOIN stores USING (store_id)
    LEFT JOIN products USING (product_id)
)
GROUP BY 1, 2, 3, 4
