-- uses: planned_lines
WITH gains AS (
    SELECT campaign_id, product_id, discount,
           coalesce(sum(number_of_items) FILTER (NOT is_post), 0)::BIGINT AS baseline_items,
           coalesce(sum(number_of_items) FILTER (is_post), 0)::BIGINT AS post_items,
           post_items - baseline_items AS item_gain
    FROM dwd_campaign
    LEFT JOIN (FROM planned_lines WHERE purchase_type = 'instore') USING (campaign_id, product_id)
    GROUP BY campaign_id, product_id, discount
)
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY item_gain DESC, product_id) AS position,
       product_id, product_name, brand, discount, baseline_items, post_items, item_gain
FROM gains
LEFT JOIN dim_product USING (product_id)
QUALIFY position <= 10
