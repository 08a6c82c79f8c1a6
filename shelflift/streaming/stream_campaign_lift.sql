-- uses: planned_lines
SELECT campaign_id, product_id,
       coalesce(sum(number_of_items) FILTER (NOT is_post), 0)::BIGINT AS baseline_items,
       coalesce(sum(number_of_items) FILTER (is_post), 0)::BIGINT AS post_items,
       coalesce(sum(total_price * paid_share) FILTER (NOT is_post), 0) AS baseline_revenue,
       coalesce(sum(total_price * paid_share) FILTER (is_post), 0) AS post_revenue
FROM planned_lines
WHERE purchase_type = 'instore'
GROUP BY ALL
