-- uses: budget_attribution_daily, campaign_cost_product_daily
WITH expected AS (
    SELECT DISTINCT campaign_id, unnest(range(1, 6)) AS slot,
           unnest(['In-store Setup', 'Flyer Launch', 'Local Community Events', 'Loyalty Program',
                   'Digital Push']) AS activity
    FROM dwd_campaign
), attributed AS (
    SELECT campaign_id, [cost_in_store, cost_flyer, cost_community, cost_loyalty, cost_push] AS costs
    FROM budget_attribution_daily
), layered AS (
    SELECT campaign_id, [cost_in_store, cost_flyer, cost_community, cost_loyalty, cost_push] AS costs
    FROM campaign_cost_product_daily
), compared AS (
    SELECT campaign_id, activity,
           (SELECT coalesce(sum(spent), 0)::BIGINT FROM budget_log b
            WHERE b.campaign_id = e.campaign_id AND b.activity = e.activity) AS logged_spend,
           (SELECT coalesce(sum(costs[slot]), 0) FROM attributed a
            WHERE a.campaign_id = e.campaign_id) AS attributed_spend,
           (SELECT coalesce(sum(costs[slot]), 0) FROM layered l
            WHERE l.campaign_id = e.campaign_id) AS layer_spend
    FROM expected e
)
SELECT *, layer_spend / nullif(logged_spend, 0) AS layer_ratio FROM compared
