SELECT row_number() OVER (ORDER BY created_at, event_id) AS position, *
FROM web_events
WHERE user_id = (SELECT user_id FROM web_events WHERE user_id IS NOT NULL
                 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
ORDER BY position
