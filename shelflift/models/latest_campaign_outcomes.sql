-- Each customer's lines before the latest campaign, and whether they responded to it.
WITH audience AS (
    SELECT *, unnest((SELECT list(customer_id) FROM dim_customer)) AS customer_id
    FROM (SELECT campaign_id, start_date FROM dwd_campaign ORDER BY start_date DESC, campaign_id DESC LIMIT 1)
)
SELECT customer_id, campaign_id, count(*) FILTER (sale_date < a.start_date) AS earlier_lines,
       count(*) FILTER (number_of_items > 0 AND sale_date BETWEEN c.start_date AND c.end_date) > 0 AS responded
FROM audience a
LEFT JOIN dwd_sale USING (customer_id)
LEFT JOIN dwd_campaign c USING (campaign_id, product_id)
GROUP BY customer_id, campaign_id
