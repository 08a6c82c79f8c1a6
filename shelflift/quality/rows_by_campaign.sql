-- uses: campaign_cost_sale_product_daily, campaign_product_report
WITH both_tables AS (
    SELECT 'campaign_cost_sale_product_daily' AS table_name, campaign_id FROM campaign_cost_sale_product_daily
    UNION ALL
    SELECT 'campaign_product_report', campaign_id FROM campaign_product_report
)
SELECT table_name, ifnull(campaign_id, 19999) AS campaign_id, count(*) AS row_cnt FROM both_tables GROUP BY ALL
