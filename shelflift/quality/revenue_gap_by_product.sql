-- uses: priced_lines
WITH sold AS (
    SELECT sale_date AS date, product_id, coalesce(sum(total_price), 0) AS revenue_sale
    FROM priced_lines
    WHERE is_known
    GROUP BY ALL
)
SELECT date, product_id, count(*) AS campaigns, min(campaign_id) AS first_campaign_id,
       max(campaign_id) AS last_campaign_id, revenue_sale, revenue_sale * (count(*) - 1) AS excess_revenue
FROM sold
JOIN dwd_campaign USING (product_id)
WHERE date BETWEEN start_date AND end_date
GROUP BY date, product_id, revenue_sale
HAVING count(*) > 1
