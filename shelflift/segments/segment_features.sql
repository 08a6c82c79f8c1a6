-- uses: campaign_product_cost, segment_product_sales
WITH segment_sales AS (
    SELECT campaign_id AS report_campaign_id, product_id, age_group, is_vip_membership, family_size, occupation,
           b.total_price AS earned_before, p.total_price AS at_list_price, p.total_discount_price AS at_discount
    FROM (FROM segment_product_sales WHERE period = 'baseline') b
    LEFT JOIN (FROM segment_product_sales WHERE period = 'post') p
        USING (campaign_id, product_id, age_group, is_vip_membership, family_size, occupation)
), pairs AS (
    SELECT * EXCLUDE (cost_ad_total), if(is_included_in_campaign = 1, at_discount, at_list_price) AS earned
    FROM campaign_product_cost
    LEFT JOIN segment_sales USING (report_campaign_id, product_id)
)
SELECT report_campaign_id AS campaign_id, age_group, is_vip_membership, family_size, occupation,
       ifnull(sum(COLUMNS('^cost_.*')), 0) AS "\0",
       ifnull(sum(list_sum([*COLUMNS('^cost_')])), 0) AS total_campaign_cost,
       sum(earned_before) AS baseline_revenue, sum(earned) AS campaign_revenue,
       sum(earned - earned_before) AS incremental_revenue
FROM pairs
GROUP BY ALL
