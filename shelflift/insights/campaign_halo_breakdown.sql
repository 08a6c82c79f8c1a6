-- uses: campaign_windows
WITH plans AS (
    SELECT campaign_id, list(product_id) AS planned, list(DISTINCT brand) AS brands,
           list(DISTINCT category) AS categories
    FROM dwd_campaign
    LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
), assortment AS (
    SELECT *, unnest((SELECT list(product_id) FROM dim_product)) AS product_id FROM campaign_windows
), relations AS (
    SELECT campaign_id, campaign_length,
           CASE WHEN list_contains(planned, a.product_id) THEN 'campaign'
                WHEN list_contains(brands, brand) AND list_contains(categories, category) THEN 'brand_and_category'
                WHEN list_contains(brands, brand) THEN 'brand'
                WHEN list_contains(categories, category) THEN 'category'
                ELSE 'unrelated' END AS relation,
           count(DISTINCT a.product_id) AS products,
           coalesce(sum(number_of_items * retail_price) FILTER (sale_date < start_date), 0) AS baseline_revenue,
           coalesce(sum(number_of_items * retail_price) FILTER (sale_date >= start_date), 0) AS post_revenue
    FROM assortment a
    JOIN plans USING (campaign_id)
    JOIN dim_product USING (product_id)
    LEFT JOIN dwd_sale s
      ON s.product_id = a.product_id AND purchase_type = 'instore' AND sale_date BETWEEN baseline_start AND post_end
    GROUP BY ALL
)
SELECT * EXCLUDE (campaign_length),
       if(baseline_revenue >= 0.005,
          (post_revenue / (campaign_length + 6)) / (baseline_revenue / (campaign_length + 7)), NULL) AS daily_ratio
FROM relations
