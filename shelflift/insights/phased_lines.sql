-- All lines of each campaign's periods, with their phase and whether the campaign plans their product.
-- uses: priced_lines, campaign_windows
SELECT w.campaign_id, s.*, c.product_id IS NOT NULL AS is_planned,
       CASE WHEN sale_date < w.start_date THEN 'baseline' WHEN sale_date > w.end_date THEN 'after'
            ELSE 'campaign' END AS phase
FROM campaign_windows w
JOIN priced_lines s ON s.sale_date BETWEEN w.baseline_start AND w.post_end
LEFT JOIN dwd_campaign c ON c.campaign_id = w.campaign_id AND c.product_id = s.product_id
