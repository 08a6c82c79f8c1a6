-- uses: campaign_report, campaign_product_report
SELECT 'campaign_report' AS table_name, campaign_id, count(*) AS row_cnt,
       sum(campaign_revenue) AS campaign_revenue
FROM campaign_report
GROUP BY ALL
UNION ALL
SELECT 'campaign_product_report', report_campaign_id, count(*), sum(campaign_revenue)
FROM campaign_product_report
GROUP BY ALL
