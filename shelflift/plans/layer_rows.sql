-- The rows of all three daily layers, each with the amount that audits sum.
-- uses: sale_customer_product_daily, campaign_cost_product_daily, campaign_cost_sale_product_daily
SELECT 'sale_customer_product_daily' AS table_name, date, product_id, total_price AS amount
FROM sale_customer_product_daily
UNION ALL
SELECT 'campaign_cost_product_daily', date, product_id, cost_ad_total FROM campaign_cost_product_daily
UNION ALL
SELECT 'campaign_cost_sale_product_daily', date, product_id, total_price FROM campaign_cost_sale_product_daily
