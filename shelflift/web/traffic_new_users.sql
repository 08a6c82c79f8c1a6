SELECT created_at::DATE AS traffic_day, id AS user_id, * EXCLUDE (id, created_at)
FROM web_users
WHERE traffic_day BETWEEN '2024-01-01' AND '2025-01-31'
