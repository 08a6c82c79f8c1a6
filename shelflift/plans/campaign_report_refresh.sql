-- uses: campaign_report, campaign_report_detail, campaign_windows, history_days, priced_lines
WITH early_sales AS (
    SELECT w.campaign_id AS report_campaign_id, s.product_id, sum(coalesce(s.total_price, 0)) AS at_list_price,
           sum(coalesce(s.total_price, 0) * (1 - c.discount)) AS at_discount
    FROM priced_lines s
    JOIN history_days h ON h.date = s.sale_date
    JOIN campaign_windows w ON s.sale_date BETWEEN w.post_start AND w.post_end
    LEFT JOIN dwd_campaign c ON c.product_id = s.product_id AND s.sale_date BETWEEN c.start_date AND c.end_date
    WHERE s.loaded_at < TIMESTAMP '2025-04-01' AND s.purchase_type = 'instore'
      AND coalesce(c.campaign_id = w.campaign_id, true)
    GROUP BY ALL
), early_revenue AS (
    SELECT report_campaign_id AS campaign_id,
           sum(if(is_included_in_campaign = 1, at_discount, at_list_price)) AS revenue_before
    FROM campaign_report_detail
    JOIN early_sales USING (report_campaign_id, product_id)
    GROUP BY report_campaign_id
), arrivals AS (
    SELECT w.campaign_id, count(s.sale_date) AS new_lines
    FROM campaign_windows w
    LEFT JOIN dwd_sale s
      ON s.loaded_at >= TIMESTAMP '2025-04-01' AND s.sale_date BETWEEN w.baseline_start AND w.post_end
    GROUP BY ALL
)
SELECT campaign_id, new_lines, new_lines > 0 AS refreshed, revenue_before, campaign_revenue AS revenue_after
FROM campaign_report
JOIN arrivals USING (campaign_id)
LEFT JOIN early_revenue USING (campaign_id)
WHERE is_halo_effect = 'all'
