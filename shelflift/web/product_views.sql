-- Product page events with their day and the product id in their address.
SELECT created_at::DATE AS event_day, *, string_split(uri, '/')[3] AS product_id
FROM web_events
WHERE event_type = 'product'
