-- uses: planned_lines, campaign_windows
SELECT campaign_id, store_id, purchase_type, city, province,
       coalesce(sum(total_price * paid_share) FILTER (NOT is_post), 0) AS baseline_revenue,
       coalesce(sum(total_price * paid_share) FILTER (is_post), 0) AS post_revenue,
       post_revenue - baseline_revenue * (campaign_length + 6) / (campaign_length + 7) AS revenue_lift
FROM planned_lines
JOIN campaign_windows USING (campaign_id)
LEFT JOIN dim_store USING (store_id)
GROUP BY campaign_id, campaign_length, store_id, purchase_type, city, province
