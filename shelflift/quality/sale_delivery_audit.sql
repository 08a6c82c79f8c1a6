-- uses: history_days
WITH store_days AS (
    SELECT store_id, unnest((SELECT list(date) FROM history_days)) AS date FROM dim_store
)
SELECT d.store_id, d.date, count(s.order_id) AS lines,
       count(*) FILTER (loaded_at::DATE > sale_date + 1) AS late_lines,
       lines - count(DISTINCT (order_id, customer_id, product_id, number_of_items, purchase_type))
           FILTER (order_id IS NOT NULL) AS repeated_lines,
       max(loaded_at) AS last_loaded_at
FROM store_days d
LEFT JOIN dwd_sale s ON s.store_id = d.store_id AND s.sale_date = d.date
GROUP BY d.store_id, d.date
