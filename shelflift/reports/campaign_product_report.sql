-- uses: campaign_product_cost, in_store_period_sales, campaign_headers
SELECT c.report_campaign_id, c.product_id, product_name, brand, is_brand_halo_effect, category,
       is_category_halo_effect, is_included_in_campaign,
       coalesce(c.campaign_id, c.report_campaign_id) AS campaign_id,
       h.* EXCLUDE (campaign_id, count_product), discount, count_product, COLUMNS('^cost_'),
       before_price AS baseline_revenue, before_cost AS baseline_cost,
       if(is_included_in_campaign = 1, post_discount_price, post_price) AS campaign_revenue,
       post_cost AS campaign_cost, estimated_sales_increase / 100 * before_price AS estimated_revenue,
       campaign_revenue - before_price AS incremental_revenue,
       avg(if(is_included_in_campaign = 1 AND brand || category IS NOT NULL, COLUMNS('^cost_.*'), NULL))
           OVER (PARTITION BY c.report_campaign_id, brand, category) AS "halo_\0"
FROM campaign_product_cost c
LEFT JOIN in_store_period_sales USING (report_campaign_id, product_id)
LEFT JOIN campaign_headers h ON h.campaign_id = c.campaign_id
