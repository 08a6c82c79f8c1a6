WITH bounded AS (
    SELECT *, CASE WHEN clicks > 0 AND cost IS NOT NULL
                   THEN least(greatest(round(cost * 100), 10 * clicks), 30 * clicks) END AS cents
    FROM dwd_ads
)
SELECT date, campaign_id, product_id, ad_group, ads_campaign_type, impressions, clicks, cost,
       if(impressions > 0, clicks / impressions, NULL) AS ctr,
       if(clicks > 0, conversions / clicks, NULL) AS conversion_rate,
       floor(cents / clicks + 0.5) / 100 AS bounded_cpc, cents / 100 AS bounded_cost
FROM bounded
