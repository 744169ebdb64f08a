-- The catalog after the deciding change of each product.
WITH deciding AS (
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_no DESC) = 1
)
SELECT product_id, title, category, list_price, change_no, make_timestamp(epoch_us(changed_at)) AS changed_at
FROM deciding
WHERE NOT is_delete
UNION ALL
SELECT product_id, title, category, list_price, NULL, NULL FROM products ANTI JOIN deciding USING (product_id)
