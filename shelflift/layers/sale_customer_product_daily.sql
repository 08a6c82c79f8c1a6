-- uses: city_position
WITH quantities AS (
    SELECT * EXCLUDE (number_of_items, loaded_at), sum(number_of_items)::BIGINT AS items
    FROM dwd_sale
    GROUP BY ALL
)
SELECT q.sale_date AS date, q.product_id, q.purchase_type, p.product_name, p.category, p.brand, q.order_id,
       q.items AS number_of_items, p.retail_price, p.cost AS retail_cost,
       q.items * p.retail_price AS total_price, q.items * p.cost AS total_cost,
       q.customer_id, c.* EXCLUDE (customer_id) RENAME (longitude AS customer_long, latitude AS customer_lat),
       q.store_id, s.* EXCLUDE (store_id) RENAME (address AS store_address, lat AS store_lat,
                                                  long AS store_long, population AS city_population),
       t.city_lat, t.city_long
FROM quantities q
LEFT JOIN dim_product p ON p.product_id = q.product_id
LEFT JOIN dim_customer c ON c.customer_id = q.customer_id
LEFT JOIN dim_store s ON s.store_id = q.store_id
LEFT JOIN city_position t ON t.city = s.city
