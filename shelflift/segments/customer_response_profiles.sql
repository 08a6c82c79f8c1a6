-- The features that customers are clustered by.
WITH lines AS (
    SELECT s.*, EXISTS (FROM dwd_campaign c
                        WHERE c.product_id = s.product_id
                          AND s.sale_date BETWEEN c.start_date AND c.end_date) AS on_campaign
    FROM dwd_sale s
)
SELECT customer_id, count(*) AS lines, count(*) FILTER (on_campaign) / count(*) AS campaign_share,
       count(*) FILTER (purchase_type = 'online') / count(*) AS online_share, age, family_size
FROM lines
JOIN dim_customer USING (customer_id)
GROUP BY ALL
