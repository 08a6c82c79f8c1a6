WITH reported AS (
    SELECT campaign_id, ad_group, coalesce(sum(cost), 0) AS ad_cost, coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(conversions), 0)::BIGINT AS conversions,
           (SELECT count(*) FROM dim_customer c WHERE c.ad_group = a.ad_group) AS audience
    FROM dwd_ads a
    WHERE campaign_id IS NOT NULL AND ad_group IS NOT NULL
    GROUP BY campaign_id, ad_group
), responses AS (
    SELECT campaign_id, ad_group, customer_id, number_of_items AS items
    FROM dwd_sale
    JOIN dim_customer USING (customer_id)
    JOIN (SELECT DISTINCT campaign_id, ad_group, product_id, date AS sale_date FROM dwd_ads)
        USING (ad_group, product_id, sale_date)
), compared AS (
    SELECT r.*, count(DISTINCT customer_id) AS buyers, coalesce(sum(items), 0)::BIGINT AS number_of_items
    FROM reported r
    LEFT JOIN responses USING (campaign_id, ad_group)
    GROUP BY ALL
)
SELECT *, ad_cost / nullif(buyers, 0) AS cost_per_buyer FROM compared
