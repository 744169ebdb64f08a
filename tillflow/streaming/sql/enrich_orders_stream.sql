-- Every order record with its customer, product and store.
SELECT partition_no, record_offset, order_id, event_time, customer_id, product_id, store_id, quantity, amount, currency,
       tier, title, category, list_price, store_name, store_region
FROM raw_events
LEFT JOIN shoppers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
WHERE event_type = 'ORDER_CREATED'
