WITH purchases AS (
    SELECT user_id AS id, coalesce(sum(sale_price), 0) AS paid
    FROM web_order_items i
    JOIN web_orders USING (order_id, user_id)
    WHERE i.status = 'Complete'
    GROUP BY ALL
)
SELECT date_trunc('month', created_at)::DATE AS signup_month, traffic_source, count(*) AS users,
       count(*) FILTER (id IN (SELECT user_id FROM web_events WHERE event_type = 'product')) AS viewers,
       count(*) FILTER (id IN (SELECT user_id FROM web_orders)) AS orderers,
       count(paid) AS buyers, coalesce(sum(paid), 0) AS sale_price
FROM web_users
LEFT JOIN purchases USING (id)
GROUP BY signup_month, traffic_source
