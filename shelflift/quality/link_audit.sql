WITH links (table_name, column_name) AS (
    VALUES ('dwd_sale', 'product_id'), ('dwd_sale', 'customer_id'), ('dwd_sale', 'store_id'),
           ('dim_store', 'city'), ('dwd_campaign', 'product_id'), ('budget_log', 'campaign_id'),
           ('dwd_ads', 'product_id'), ('dwd_ads', 'campaign_id'), ('dwd_ads', 'ad_group')
), checked (table_name, column_name, value, is_found) AS (
    SELECT 'dwd_sale', 'product_id', product_id::TEXT, product_id IN (SELECT product_id FROM dim_product)
    FROM dwd_sale
    UNION ALL
    SELECT 'dwd_sale', 'customer_id', customer_id::TEXT, customer_id IN (SELECT customer_id FROM dim_customer)
    FROM dwd_sale
    UNION ALL
    SELECT 'dwd_sale', 'store_id', store_id::TEXT, store_id IN (SELECT store_id FROM dim_store) FROM dwd_sale
    UNION ALL
    SELECT 'dim_store', 'city', city, city IN (SELECT city FROM dim_city) FROM dim_store
    UNION ALL
    SELECT 'dwd_campaign', 'product_id', product_id::TEXT, product_id IN (SELECT product_id FROM dim_product)
    FROM dwd_campaign
    UNION ALL
    SELECT 'budget_log', 'campaign_id', campaign_id::TEXT, campaign_id IN (SELECT campaign_id FROM dwd_campaign)
    FROM budget_log
    UNION ALL
    SELECT 'dwd_ads', 'product_id', product_id::TEXT, product_id IN (SELECT product_id FROM dim_product)
    FROM dwd_ads
    UNION ALL
    SELECT 'dwd_ads', 'campaign_id', campaign_id::TEXT, campaign_id IN (SELECT campaign_id FROM dwd_campaign)
    FROM dwd_ads
    UNION ALL
    SELECT 'dwd_ads', 'ad_group', ad_group::TEXT, ad_group IN (SELECT ad_group FROM dim_customer) FROM dwd_ads
)
SELECT table_name, column_name, count(c.table_name) AS row_cnt, row_cnt - count(value) AS null_rows,
       count(value) FILTER (is_found IS NOT TRUE) AS unknown_rows,
       count(DISTINCT value) FILTER (is_found IS NOT TRUE) AS unknown_values
FROM links
LEFT JOIN checked c USING (table_name, column_name)
GROUP BY table_name, column_name
