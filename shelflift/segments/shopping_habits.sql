-- The points that buyers are clustered by from a fixed start.
SELECT customer_id, count(*) AS lines, count(DISTINCT (sale_date, order_id)) AS orders,
       [ln(orders), ln(lines / orders), 3 * count(*) FILTER (purchase_type = 'online') / lines] AS point
FROM dwd_sale
WHERE customer_id IS NOT NULL
GROUP BY customer_id
