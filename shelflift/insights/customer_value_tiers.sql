-- uses: priced_lines
WITH buyers AS (
    SELECT customer_id, max(sale_date) AS last_visit, count(DISTINCT (sale_date, order_id)) AS orders,
           coalesce(sum(total_price::DECIMAL(18, 2)), 0)::DOUBLE AS total_price
    FROM priced_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_visit, customer_id) - 1) // count(*) OVER () AS recency_tier,
       1 + 5 * (rank() OVER (ORDER BY orders, customer_id) - 1) // count(*) OVER () AS frequency_tier,
       1 + 5 * (rank() OVER (ORDER BY total_price, customer_id) - 1) // count(*) OVER () AS value_tier
FROM buyers
