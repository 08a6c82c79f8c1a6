-- The true counts that the trailing estimates aim at.
WITH visits AS (
    SELECT DISTINCT store_id, sale_date, customer_id FROM dwd_sale WHERE store_id + customer_id IS NOT NULL
)
SELECT d.store_id, d.date, count(*) FILTER (v.sale_date = d.date) AS day_customers,
       count(DISTINCT customer_id) AS trailing_customers
FROM (SELECT DISTINCT store_id, sale_date AS date FROM visits) d
JOIN visits v ON v.store_id = d.store_id AND v.sale_date BETWEEN d.date - 7 AND d.date
GROUP BY ALL
