-- uses: planned_lines, campaign_windows
WITH margins AS (
    SELECT campaign_id, is_post, number_of_items * (retail_price * paid_share - retail_cost) AS margin
    FROM planned_lines
), campaigns AS (
    SELECT campaign_id, coalesce(sum(margin) FILTER (NOT is_post), 0) AS baseline_margin,
           coalesce(sum(margin) FILTER (is_post), 0) AS post_margin,
           post_margin - baseline_margin * (campaign_length + 6) / (campaign_length + 7) AS margin_lift,
           (SELECT coalesce(sum(spent), 0)::BIGINT FROM budget_log b WHERE b.campaign_id = w.campaign_id) AS spend
    FROM campaign_windows w
    LEFT JOIN margins USING (campaign_id)
    GROUP BY campaign_id, campaign_length
)
SELECT *, if(spend > 0, (margin_lift - spend) / spend, NULL) AS roi,
       if(roi IS NOT NULL, rank() OVER (ORDER BY round(roi, 6) DESC NULLS LAST), NULL) AS roi_rank
FROM campaigns
