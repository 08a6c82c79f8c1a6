SELECT report_date, campaign_id, ads_campaign_type, count(*) AS ad_rows, coalesce(sum(cost), 0) AS cost,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM (SELECT *, date + unnest(range(8))::INTEGER AS report_date FROM dwd_ads)
GROUP BY ALL
