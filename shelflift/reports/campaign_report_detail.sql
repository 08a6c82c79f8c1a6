-- uses: product_costs_by_span, in_store_period_sales
SELECT c.* EXCLUDE (span), before_price AS baseline_revenue, before_cost AS baseline_cost,
       if(is_included_in_campaign = 1, own_discount_price, own_price) AS campaign_revenue,
       own_cost AS campaign_cost, estimated_sales_increase / 100 * before_price AS estimated_incremental_revenue,
       campaign_revenue - before_price AS incremental_revenue
FROM product_costs_by_span c
LEFT JOIN in_store_period_sales USING (report_campaign_id, product_id)
WHERE span = 'post'
