-- uses: product_views
SELECT * EXCLUDE (event_id, created_at) FROM product_views WHERE event_day BETWEEN '2025-01-01' AND '2025-01-31'
