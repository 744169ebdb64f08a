-- Each product with the targets of its moves, one entry per move. PageRank is taken over this graph.
SELECT product_id, coalesce(list(next_product) FILTER (next_product <> product_id), []) AS targets
FROM (
    SELECT product_id, lead(product_id) OVER (PARTITION BY session_id ORDER BY event_time, product_id) AS next_product
    FROM raw_events
    WHERE event_type = 'PRODUCT_VIEWED' AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY 1
