-- uses: product_views
SELECT i.created_at::DATE AS item_day, last_view.event_id IS NOT NULL AS viewed, last_view.traffic_source,
       count(*) AS units, coalesce(sum(i.sale_price), 0) AS sale_price
FROM web_order_items i
LEFT JOIN LATERAL (
    SELECT v.event_id, v.traffic_source
    FROM product_views v
    WHERE v.user_id = i.user_id AND v.product_id = i.product_id::TEXT
      AND v.created_at BETWEEN i.created_at - INTERVAL 168 HOURS AND i.created_at
    ORDER BY v.created_at DESC, v.event_id DESC
    LIMIT 1
) last_view ON true
WHERE i.status = 'Complete'
GROUP BY ALL
