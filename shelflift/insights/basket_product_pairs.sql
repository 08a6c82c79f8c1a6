WITH held AS (
    SELECT DISTINCT sale_date, order_id, product_id, brand, category
    FROM dwd_sale
    JOIN dim_product USING (product_id)
    WHERE number_of_items > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM held
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both, a.orders AS orders_a,
           b.orders AS orders_b, ifnull(a.brand = b.brand OR a.category = b.category, false) AS is_related
    FROM counted a
    JOIN counted b USING (sale_date, order_id)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT * EXCLUDE (is_related), orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
       orders_both * (SELECT count(DISTINCT (sale_date, order_id)) FROM held) / (orders_a * orders_b) AS lift, is_related
FROM pairs
WHERE orders_both >= 5
