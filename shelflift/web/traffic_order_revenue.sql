SELECT o.created_at::DATE AS order_day, i.product_id, o.user_id, sum(i.sale_price) AS sale_price
FROM web_orders o
LEFT JOIN web_order_items i
  ON i.order_id = o.order_id AND i.user_id = o.user_id AND i.status = 'Complete'
 AND i.created_at::DATE BETWEEN '2025-01-01' AND '2025-01-31'
WHERE order_day BETWEEN '2025-01-01' AND '2025-01-31'
GROUP BY ALL
ORDER BY order_day
