-- uses: segmented_customers, priced_lines
WITH members AS (
    SELECT *, dense_rank() OVER (ORDER BY age_group, is_vip_membership, family_size, occupation) AS segment
    FROM segmented_customers
), sizes AS (
    SELECT segment, age_group, is_vip_membership, family_size, occupation, count(*) AS customers,
           avg(annual_salary_estimate) AS salary_avg
    FROM members
    GROUP BY ALL
), purchases AS (
    SELECT segment, l.* FROM members JOIN priced_lines l USING (customer_id)
), trade AS (
    SELECT segment, count(DISTINCT customer_id) AS buyers, sum(total_price) AS revenue,
           count(DISTINCT (customer_id, sale_date, order_id)) AS orders
    FROM purchases
    GROUP BY ALL
), favourites AS (
    SELECT segment, category AS top_category
    FROM purchases
    WHERE category IS NOT NULL
    GROUP BY segment, category
    QUALIFY row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, category) = 1
)
SELECT age_group, is_vip_membership, family_size, occupation, customers, coalesce(buyers, 0) AS buyers,
       salary_avg, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS total_price, top_category
FROM sizes
LEFT JOIN trade USING (segment)
LEFT JOIN favourites USING (segment)
