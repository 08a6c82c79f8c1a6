-- uses: priced_lines, city_position
SELECT date_trunc('month', sale_date)::DATE AS month, province, city, category, city_lat, city_long,
       count(DISTINCT (sale_date, order_id)) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(number_of_items), 0)::BIGINT AS number_of_items, coalesce(sum(total_price), 0) AS total_price,
       coalesce(sum(total_cost), 0) AS total_cost
FROM priced_lines
LEFT JOIN dim_store USING (store_id)
LEFT JOIN city_position USING (city)
GROUP BY ALL
