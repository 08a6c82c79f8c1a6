WITH compared AS (
    SELECT order_id, o.created_at IS NOT NULL AS is_order, o.user_id, o.num_of_item,
           count(i.order_id) AS item_rows, bool_or(i.user_id IS DISTINCT FROM o.user_id) AS has_stranger
    FROM web_orders o
    FULL JOIN web_order_items i USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN NOT is_order THEN 'no_order' WHEN item_rows = 0 THEN 'no_items'
            WHEN has_stranger THEN 'user_mismatch'
            WHEN num_of_item IS DISTINCT FROM item_rows THEN 'count_mismatch' END AS problem,
       user_id, num_of_item, item_rows
FROM compared
WHERE problem IS NOT NULL
