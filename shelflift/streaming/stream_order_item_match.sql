SELECT o.created_at::DATE AS order_day, order_id, user_id, product_id, sale_price, o.status AS order_status,
       i.created_at AS item_created_at
FROM web_order_items i
JOIN web_orders o USING (order_id, user_id)
WHERE i.status = 'Complete'
