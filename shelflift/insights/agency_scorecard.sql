WITH activity AS (
    SELECT agency_or_specialist, date, campaign_id, budget_id, spent FROM budget_log
    UNION ALL BY NAME
    SELECT * FROM dwd_ads
), months AS (
    SELECT agency_or_specialist, date_trunc('month', date)::DATE AS month, count(DISTINCT campaign_id) AS campaigns,
           count(budget_id) AS entries, coalesce(sum(spent), 0)::BIGINT AS logged_spend,
           coalesce(sum(cost), 0) AS ad_cost, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS conversions
    FROM activity
    GROUP BY ALL
)
SELECT *, if(impressions > 0, clicks / impressions, NULL) AS ctr,
       if(conversions > 0, ad_cost / conversions, NULL) AS cost_per_conversion
FROM months
