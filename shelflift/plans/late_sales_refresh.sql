WITH stored_rows AS (
    SELECT sale_date AS date, count(*) AS lines, sum(number_of_items) AS items,
           count(*) FILTER (loaded_at >= TIMESTAMP '2025-04-01') AS late
    FROM dwd_sale
    GROUP BY sale_date, product_id, customer_id, store_id, order_id, purchase_type
)
SELECT date, sum(late)::BIGINT AS new_lines, new_lines > 0 AS rewritten,
       count(*) FILTER (late < lines) AS rows_before, count(*) AS rows_after, sum(items)::BIGINT AS items_after
FROM stored_rows
GROUP BY date
