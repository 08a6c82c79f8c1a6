-- The combined layer's rows, once per campaign whose periods include their day.
-- uses: campaign_windows, campaign_cost_sale_product_daily
SELECT w.campaign_id AS report_campaign_id, l.*, l.date >= w.post_start AS is_post,
       l.date BETWEEN w.start_date AND w.end_date AS is_running
FROM campaign_windows w
JOIN campaign_cost_sale_product_daily l ON l.date BETWEEN w.baseline_start AND w.post_end
