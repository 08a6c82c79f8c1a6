WITH RECURSIVE moved AS (
    SELECT sale_date AS date, store_id, product_id, number_of_items AS sold, 0 AS delivered FROM dwd_sale
    UNION ALL
    SELECT delivery_date, store_id, product_id, 0, quantity FROM (SELECT DISTINCT * FROM stock_delivery)
), shelf_days AS (
    SELECT date, store_id, product_id, ifnull(sum(sold), 0)::BIGINT AS items_sold,
           ifnull(sum(delivered), 0)::BIGINT AS delivered,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS step
    FROM moved
    SEMI JOIN dim_store USING (store_id)
    SEMI JOIN dim_product USING (product_id)
    GROUP BY date, store_id, product_id
), mornings AS (
    SELECT store_id, product_id, step, greatest(stock_quantity, 0) AS opening_stock
    FROM shelf_days
    LEFT JOIN stock_opening USING (store_id, product_id)
    WHERE step = 1
    UNION ALL
    SELECT store_id, product_id, step + 1, greatest(greatest(opening_stock - items_sold, 0) + delivered, 0)
    FROM mornings
    JOIN shelf_days USING (store_id, product_id, step)
)
SELECT date, store_id, product_id, opening_stock, items_sold, greatest(items_sold - opening_stock, 0) AS shortfall,
       greatest(opening_stock - items_sold, 0) AS stock_quantity, delivered,
       greatest(stock_quantity + delivered, 0) AS carried_stock
FROM shelf_days
JOIN mornings USING (store_id, product_id, step)
