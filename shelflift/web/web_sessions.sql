WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, event_id)
                           + INTERVAL 30 MINUTE AS is_new
    FROM (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS visit FROM paused
), visits AS (
    SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
           first(traffic_source ORDER BY created_at, event_id) AS traffic_source, count(*) AS events,
           count(*) FILTER (event_type = 'product') AS product_views,
           count(*) FILTER (event_type = 'cart') > 0 AS reached_cart,
           count(*) FILTER (event_type = 'checkout') > 0 AS reached_checkout
    FROM numbered
    GROUP BY user_id, visit
)
SELECT *, (SELECT count(*) FROM web_orders o
           WHERE o.user_id = v.user_id
             AND o.created_at BETWEEN session_start AND session_end + INTERVAL 30 MINUTE) AS orders
FROM visits v
