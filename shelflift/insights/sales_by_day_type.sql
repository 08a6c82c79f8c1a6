SELECT store_id,
       CASE WHEN isodow(sale_date) <= 4 THEN 'weekday'
            WHEN sale_date IN ('2024-01-01', '2024-03-29', '2024-07-01', '2024-12-25', '2025-01-01', '2025-04-18')
                THEN 'holiday'
            WHEN isodow(sale_date) >= 6 THEN 'weekend'
            ELSE 'friday' END AS day_type,
       count(DISTINCT sale_date) AS days, count(DISTINCT (sale_date, order_id)) AS orders, count(*) AS lines,
       coalesce(sum(number_of_items), 0)::BIGINT AS number_of_items, orders / days AS orders_per_day
FROM dwd_sale
GROUP BY store_id, day_type
