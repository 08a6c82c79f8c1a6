WITH chosen AS (
    SELECT user_id, product_id
    FROM web_order_items
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
    ORDER BY count(*) DESC, user_id, product_id
    LIMIT 1
)
SELECT o.*, product_id, count(i.order_id) AS product_units, sum(i.sale_price) AS product_amount
FROM web_orders o
JOIN chosen USING (user_id)
LEFT JOIN web_order_items i USING (order_id, user_id, product_id)
GROUP BY ALL
