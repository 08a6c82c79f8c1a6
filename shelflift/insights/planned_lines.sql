-- Lines of each campaign's planned products in its periods, with the share of the list price that was paid.
-- uses: priced_lines, campaign_windows
SELECT c.campaign_id, s.*, s.sale_date >= w.start_date AS is_post,
       if(s.sale_date BETWEEN w.start_date AND w.end_date, 1 - coalesce(c.discount, 0), 1) AS paid_share
FROM dwd_campaign c
JOIN campaign_windows w USING (campaign_id)
JOIN priced_lines s ON s.product_id = c.product_id AND s.sale_date BETWEEN w.baseline_start AND w.post_end
