-- uses: product_views
SELECT event_day, product_id, count(DISTINCT event_id) AS views,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS anonymous_views, max(created_at) AS last_view_at
FROM product_views
GROUP BY ALL
